SELECT feature_id, release_id, epsg, if(epsg IS NULL, 'missing_crs', 'unsupported_crs') AS reason
FROM draft_boundaries
WHERE coalesce(epsg, 0) NOT IN (4326, 7844)
