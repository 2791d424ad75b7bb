"""Column definitions for the input tables and published layers."""

# Header row of a register download. The raw table uses these names in lower case.
REGISTER_HEADERS = (
    "OBJECTID",
    "Station_name",
    "Station_address",
    "Operator",
    "Number_of_plugs",
    "Charger_Type",
    "Charger_rating",
    "Latitude",
    "Longitude",
    "LGANAME",
    "PCODE",
    "Source",
)
SOURCE_COLUMNS = tuple(header.lower() for header in REGISTER_HEADERS)
REGISTER_COLUMNS = (
    "record_id",
    "dataset_id",
    "published_at",
    "retrieved_at",
    *SOURCE_COLUMNS,
)
REGISTER_SCHEMA = (
    "record_id bigint, dataset_id string, published_at timestamp, retrieved_at timestamp, "
    + ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
)

# Required headers of a correspondence file.
CORRESPONDENCE_HEADERS = (
    "SA4_CODE_2021",
    "SA4_CODE_2026",
    "SA4_NAME_2026",
    "RATIO_FROM_TO",
    "INDIV_TO_REGION_QLTY_INDICATOR",
    "OVERALL_QUALITY_INDICATOR",
    "BMOS_NULL_FLAG",
)
CORRESPONDENCE_COLUMNS = tuple(header.lower() for header in CORRESPONDENCE_HEADERS)

REGION_LABELS = (
    "sa4_code26",
    "sa4_name26",
    "gcc_code26",
    "gcc_name26",
    "ste_code26",
    "ste_name26",
)
REGION_ATTRIBUTES = (*REGION_LABELS, "areasqkm26")

# Nested arrays of polygons, rings (exterior ring first, then holes) and vertices.
GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"

QUALITY_FLAGS = (
    "address_needs_review",
    "postcode_conflict",
    "charger_rating_is_complex",
    "charger_rating_needs_review",
    "number_of_plugs_invalid",
    "number_of_plugs_high_outlier",
    "coordinate_invalid",
    "coordinate_direction_suspicious",
    "repeated_coordinate",
    "potential_duplicate",
)

# Output column order of the cleaned register: lineage, cleaned values, derived values, flags.
SILVER_COLUMNS = (
    "source_object_id",
    "operator_raw",
    "charger_type_raw",
    "charger_rating_raw",
    "lga_name_raw",
    "postcode_raw",
    "source",
    "station_name",
    "station_address",
    "operator",
    "operator_standardised",
    "number_of_plugs",
    "latitude",
    "longitude",
    "lga_name",
    "postcode",
    "charger_type",
    "is_upcoming",
    "address_postcode",
    "charger_power_kw",
    "charger_power_min_kw",
    "charger_power_max_kw",
    "coordinate_record_count",
    *QUALITY_FLAGS,
)

# Maps each region column added to a matched record to its source boundary attribute.
REGION_FIELDS = {
    "sa4_code": "sa4_code26",
    "sa4_name": "sa4_name26",
    "gcc_code": "gcc_code26",
    "gcc_name": "gcc_name26",
    "sa4_area_sqkm": "areasqkm26",
}
MATCH_COLUMNS = ("sa4_match_method", "sa4_match_distance_m")

INPUT_COLUMNS = {
    "charging_locations": REGISTER_COLUMNS,
    "location_refreshes": REGISTER_COLUMNS,
    "operator_aliases": ("operator_alias", "standard_name"),
    "sa4_boundaries": (*REGION_ATTRIBUTES, "geometry"),
    "draft_boundaries": (
        "feature_id",
        "release_id",
        "epsg",
        *REGION_ATTRIBUTES,
        "geometry_wkb",
    ),
    "sa4_correspondence": CORRESPONDENCE_COLUMNS,
    "population_cells": ("sheet", "row_no", "col_no", "text_value", "number_value"),
    "catalog_datasets": ("dataset_id", "fetched_at", "title", "resources"),
    "landed_files": (
        "file_id",
        "file_path",
        "kind",
        "source_url",
        "http_content_type",
        "retrieved_at",
        "file_bytes",
    ),
    "provenance_sidecars": ("file_path", "written_at", "body"),
}

# Expected unique key of each input table.
INPUT_KEYS = {
    "charging_locations": ("record_id",),
    "location_refreshes": ("record_id",),
    "operator_aliases": ("operator_alias",),
    "sa4_boundaries": ("sa4_code26",),
    "draft_boundaries": ("feature_id",),
    "sa4_correspondence": ("sa4_code_2021", "sa4_code_2026"),
    "population_cells": ("sheet", "row_no", "col_no"),
    "catalog_datasets": ("dataset_id", "fetched_at"),
    "landed_files": ("file_id",),
    "provenance_sidecars": ("file_path", "written_at"),
}
