WITH parsed AS (
    SELECT TRY_CAST(TRY_CAST(trim(zcta5ce10, ' ') AS DECIMAL(30, 0)) AS INT)::VARCHAR AS zip_key,
        regexp_extract(geom, '(?i)^ *POINT *\( *([+-]?\d+(?:\.\d+)?) +([+-]?\d+(?:\.\d+)?) *\) *$',
            ['x', 'y']) AS point
    FROM raw_zip_points
    WHERE zcta5ce10 SIMILAR TO ' *[+-]?\d+(\.\d+)? *'
)
SELECT zip_key, point.x::DOUBLE AS zip_x, point.y::DOUBLE AS zip_y,
    count(*) OVER (PARTITION BY zip_key) AS source_rows
FROM parsed
WHERE zip_key IS NOT NULL AND point.x != ''
QUALIFY row_number() OVER (PARTITION BY zip_key ORDER BY zip_x, zip_y) = 1
