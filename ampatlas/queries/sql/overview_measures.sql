SELECT
    parent_selection, type_selection, status_selection,
    count(*) FILTER (chosen) AS total_locations,
    (sum(number_of_plugs) FILTER (chosen))::BIGINT AS total_plugs,
    total_plugs / total_locations AS plugs_per_location,
    avg(charger_power_kw) FILTER (chosen) AS avg_power_kw,
    max(charger_power_kw) FILTER (chosen) AS max_power_kw,
    count(DISTINCT nullif(operator_standardised, '')) FILTER (chosen) AS operator_count,
    count(DISTINCT sa4_code) FILTER (chosen) AS region_count,
    count(*) FILTER (NOT is_upcoming) AS existing_count,
    count(*) FILTER (is_upcoming) AS upcoming_count,
    count(*) FILTER (chosen AND charger_type = 'AC') AS ac_count,
    count(*) FILTER (chosen AND charger_type = 'DC') AS dc_count
FROM selected_rows
GROUP BY parent_selection, type_selection, status_selection
