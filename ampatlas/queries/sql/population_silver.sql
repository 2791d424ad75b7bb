SELECT
    sa4_code, sa4_name_2026 AS sa4_name, resident_population,
    2025::BIGINT AS population_year,
    '2025-06-30' AS population_reference_date,
    'ASGS 2021 ERP; ABS weight-one correspondence to SA4 2026' AS population_geography
FROM crosswalk_population
JOIN sa4_correspondence ON sa4_code_2026 = sa4_code
WHERE state_code = '1'
