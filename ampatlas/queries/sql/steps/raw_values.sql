-- One row per record and source column.
SELECT record_id, column_name, raw_value
FROM charging_locations
UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, dataset_id, published_at, retrieved_at)))
)
