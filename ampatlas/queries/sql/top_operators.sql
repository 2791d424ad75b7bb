SELECT
    (row_number() OVER leaders)::INT AS operator_rank,
    operator_standardised,
    count(*) AS existing_locations,
    count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER leaders / sum(count(*)) OVER () AS cumulative_share
FROM enriched
WHERE NOT is_upcoming
GROUP BY operator_standardised
WINDOW leaders AS (ORDER BY count(*) DESC, operator_standardised NULLS LAST)
QUALIFY operator_rank <= 3
