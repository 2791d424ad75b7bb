SELECT dataset_id, dataset_title, candidate_count, resource_position, resource_id, resource_name, url
FROM chosen_resources
