WITH leaders AS (
    SELECT operator_standardised AS label, count(*) AS held
    FROM enriched
    WHERE NOT is_upcoming AND operator_standardised IS NOT NULL
    GROUP BY label
    ORDER BY held DESC, label
    LIMIT 3
)
SELECT
    'focus_region' AS finding,
    round(focus_dc_per_10000_residents::DECIMAL(30, 10), 2) || ' DC / 10k residents; '
        || round((100 * focus_relative_dc_per_capita)::DECIMAL(30, 10), 1) || '% of state rate' AS headline
FROM export_evidence
UNION ALL
SELECT
    'share_gap',
    'DC share: capital ' || round((100 * capital_dc_share)::DECIMAL(30, 10), 1)
        || '% vs rest ' || round((100 * rest_dc_share)::DECIMAL(30, 10), 1)
        || '%; ' || round(dc_gap_percentage_points::DECIMAL(30, 10), 1) || ' pp gap'
FROM export_evidence
UNION ALL
SELECT
    'top_operators',
    string_agg(label, ', ' ORDER BY held DESC, label) || ': '
        || round((100 * sum(held) / (SELECT existing_locations FROM export_evidence))::DECIMAL(30, 10), 1)
        || '% of existing locations'
FROM leaders
