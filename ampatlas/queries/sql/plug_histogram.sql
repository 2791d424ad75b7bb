-- Bounds are doubled, so that half a plug is still a whole number.
WITH bins AS (
    SELECT
        (min(number_of_plugs) = max(number_of_plugs))::INT AS padding,
        2 * min(number_of_plugs)::HUGEINT - padding AS low,
        2 * max(number_of_plugs)::HUGEINT + padding AS high,
        unnest(range(1, 21)) AS bin_no
    FROM cleaned
    HAVING count(number_of_plugs) > 0
)
SELECT
    bin_no::INT AS bin_no,
    (low + (high - low) * (bin_no - 1) / 20) / 2 AS lower_edge,
    (low + (high - low) * bin_no / 20) / 2 AS upper_edge,
    (
        SELECT count(number_of_plugs) FROM cleaned
        WHERE least((2 * number_of_plugs::HUGEINT - low) * 20 // (high - low) + 1, 20) = bin_no
    ) AS record_count
FROM bins
