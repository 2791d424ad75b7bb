SELECT
    latitude, longitude, count(*) AS record_count,
    coalesce(array_to_string(list_sort(list_distinct(list(operator_tidied))), ' | '), '') AS operators,
    coalesce(array_to_string(list_sort(list_distinct(list(number_of_plugs))), ' | '), '') AS plug_counts,
    coalesce(array_to_string(list_sort(list_distinct(list(charger_type))), ' | '), '') AS charger_types
FROM cleaned
WHERE repeated_coordinate
GROUP BY latitude, longitude
