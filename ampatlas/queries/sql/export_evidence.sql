WITH counts AS (
    SELECT
        count(*) AS existing_locations,
        count(*) FILTER (charger_type = 'DC') AS dc_locations,
        count(*) FILTER (sa4_code = '106') AS focus_locations,
        count(*) FILTER (sa4_code = '106' AND charger_type = 'DC') AS focus_dc,
        count(*) FILTER (gcc_name = 'Greater Corrowen') AS capital_locations,
        count(*) FILTER (gcc_name = 'Greater Corrowen' AND charger_type = 'DC') AS capital_dc,
        count(*) FILTER (gcc_name = 'Rest of Veldoria') AS rest_locations,
        count(*) FILTER (gcc_name = 'Rest of Veldoria' AND charger_type = 'DC') AS rest_dc,
        (SELECT sum(resident_population)::BIGINT FROM per_capita_coverage) AS state_population,
        (SELECT resident_population FROM per_capita_coverage WHERE sa4_code = '106') AS focus_population,
        (SELECT coalesce(sum(existing_locations), 0)::BIGINT FROM top_operators) AS held
    FROM enriched
    WHERE NOT is_upcoming
)
SELECT
    * EXCLUDE (held),
    focus_dc / nullif(focus_locations, 0) AS focus_dc_share,
    dc_locations / nullif(existing_locations, 0) AS state_dc_share,
    focus_dc_share / nullif(state_dc_share, 0) AS focus_relative_dc_share,
    capital_dc / nullif(capital_locations, 0) AS capital_dc_share,
    rest_dc / nullif(rest_locations, 0) AS rest_dc_share,
    100 * (capital_dc_share - rest_dc_share) AS dc_gap_percentage_points,
    10000 * focus_dc / focus_population AS focus_dc_per_10000_residents,
    10000 * dc_locations / state_population AS state_dc_per_10000_residents,
    focus_dc_per_10000_residents / nullif(state_dc_per_10000_residents, 0) AS focus_relative_dc_per_capita,
    held AS top_three_locations,
    held / nullif(existing_locations, 0) AS top_three_share
FROM counts
