SELECT
    ste_code26 AS state_code, sa4_code_2021, sa4_code_2026, sa4_name_2026,
    list_transform(
        [ratio_from_to, bmos_null_flag],
        lambda text: TRY_CAST(regexp_extract(trim(text), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    ) AS numbers,
    numbers[1] IS DISTINCT FROM 1 AS not_weight_one,
    numbers[2] IS DISTINCT FROM 0 AS null_geography,
    (indiv_to_region_qlty_indicator = 'Good' AND overall_quality_indicator = 'Good') IS NOT true AS not_good
FROM sa4_correspondence
JOIN mapped_regions ON sa4_code26 = sa4_code_2026
