-- Each position as a little-endian WKB point.
SELECT
    x AS longitude, y AS latitude,
    '0101000000' || array_to_string(list_reverse(regexp_extract_all(hex(y::BIT::BLOB) || hex(x::BIT::BLOB), '..')), '')
        AS point_hex
FROM positions
