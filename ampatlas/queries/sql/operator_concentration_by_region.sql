WITH ranked AS (
    SELECT
        sa4_code, operator_standardised, count(*) AS held,
        row_number() OVER (PARTITION BY sa4_code ORDER BY count(*) DESC, operator_standardised NULLS LAST) AS place
    FROM enriched
    WHERE NOT is_upcoming
    GROUP BY sa4_code, operator_standardised
)
SELECT
    sa4_code,
    sum(held)::BIGINT AS existing_locations,
    max(operator_standardised) FILTER (place = 1) AS leading_operator,
    max(held) AS leading_locations,
    (sum(held) FILTER (place <= 3))::BIGINT AS top_three_locations,
    top_three_locations / existing_locations AS top_three_share
FROM ranked
GROUP BY sa4_code
