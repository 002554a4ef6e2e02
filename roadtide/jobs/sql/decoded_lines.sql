-- Numbers are read from the hexadecimal text of the bytes, turned to big-endian order.
WITH headers AS (
    SELECT ogc_fid, coalesce(hex(_ogr_geometry_), '') AS bytes, bytes LIKE '01%' AS little,
        CASE WHEN bytes[:10] IN ('0102000000', '0000000002') THEN bytes[11:]
            WHEN bytes[:10] IN ('0102000020', '0020000002') THEN bytes[19:] END AS body
    FROM major_lines
), words AS (
    SELECT *, list_transform(list_prepend(body[:8], regexp_extract_all(body[9:], '.{16}')),
        lambda word: if(little, array_to_string(list_reverse(regexp_extract_all(word, '..')), ''),
            word)) AS numbers
    FROM headers
), coordinates AS (
    SELECT *, TRY_CAST('0x' || numbers[1] AS BIGINT) AS n_points,
        list_transform(numbers[2:], lambda word: unhex(word)::BIT::DOUBLE) AS degrees
    FROM words
)
SELECT ogc_fid, n_points, degrees,
    CASE WHEN bytes = '' THEN 'missing'
        WHEN NOT coalesce(length(body) = 8 + 32 * n_points, false) THEN 'malformed'
        WHEN n_points < 2 THEN 'too_short'
        WHEN len(list_filter(degrees, lambda v, i: NOT abs(v) <= if(i % 2 = 1, 180, 90))) > 0
            THEN 'bad_coordinate' END AS fault
FROM coordinates
