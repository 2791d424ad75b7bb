WITH links AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY sa4_code_2026) AS arrivals,
        count(*) OVER (PARTITION BY state_code, sa4_code_2021) AS departures
    FROM state_links
    QUALIFY row_number() OVER (PARTITION BY sa4_code_2026) = 1
), figures AS (
    SELECT * FROM state_figures QUALIFY count(*) OVER (PARTITION BY state_code, sa4_code_2021) = 1
)
SELECT
    sa4_code26 AS sa4_code,
    ste_code26 AS state_code,
    CASE
        WHEN arrivals IS NULL THEN 'no_link'
        WHEN arrivals > 1 OR departures > 1 THEN 'not_one_to_one'
        WHEN not_weight_one OR not_good OR null_geography THEN 'bad_link'
        WHEN is_usable IS NOT true THEN 'bad_population'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', links.sa4_code_2021, NULL) AS sa4_code_2021,
    if(status = 'ok', figures.resident_population, NULL)::BIGINT AS resident_population
FROM mapped_regions
LEFT JOIN links ON sa4_code_2026 = sa4_code26
LEFT JOIN figures USING (state_code, sa4_code_2021)
