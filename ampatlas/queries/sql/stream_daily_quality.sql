SELECT
    make_timestamp(epoch_us(published_at))::DATE AS published_day,
    count(*) AS record_count,
    count(*) FILTER (epoch_us(retrieved_at) - epoch_us(published_at) > 86400000000) AS late_count,
    count(*) FILTER (coordinate_invalid) AS invalid_coordinate_count,
    count(*) FILTER (number_of_plugs_invalid) AS invalid_plug_count,
    count(*) FILTER (charger_rating_needs_review) AS rating_review_count,
    count(*) FILTER (postcode_conflict) AS postcode_conflict_count
FROM cleaned
GROUP BY published_day
