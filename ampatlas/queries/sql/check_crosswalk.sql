WITH counts AS (
    SELECT
        state AS state_code,
        (
            SELECT count(*) FROM mapped_regions
            WHERE ste_code26 = state AND sa4_code26 NOT IN (SELECT sa4_code_2026 FROM state_links)
        ) AS missing_destination,
        (SELECT count(*) - count(DISTINCT sa4_code_2026) FROM state_links WHERE state_code = state)
            AS repeated_destination,
        (SELECT count(*) - count(DISTINCT [sa4_code_2021]) FROM state_links WHERE state_code = state)
            AS repeated_source,
        (SELECT count(*) FROM state_links WHERE state_code = state AND not_weight_one) AS not_weight_one,
        (SELECT count(*) FROM state_links WHERE state_code = state AND not_good) AS not_good,
        (SELECT count(*) FROM state_links WHERE state_code = state AND null_geography) AS null_geography,
        (
            SELECT count(*) - count(DISTINCT sa4_code_2021) FROM state_figures WHERE state_code = state
        ) AS repeated_population_key,
        (
            SELECT count(*) FROM state_links
            ANTI JOIN (SELECT * FROM state_figures WHERE is_usable) USING (state_code, sa4_code_2021)
            WHERE state_code = state
        ) AS bad_population
    FROM (SELECT DISTINCT ste_code26 AS state FROM mapped_regions)
)
SELECT * FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (state_code))))
