WITH fields AS (
    SELECT unnest(['startdate', 'enddate', 'orderdate']) AS field_name,
        unnest([startdate, enddate, orderdate::DATE]) AS value, bad_fields, reason
    FROM screened_reservations
)
SELECT field_name,
    CASE WHEN value IS NOT NULL THEN strftime(value, '%Y-%m')
        WHEN contains(bad_fields, field_name) THEN 'malformed' ELSE 'missing' END AS bucket,
    count(*) AS n_rows, count(*) FILTER (reason IS NULL) AS n_kept,
    min(value) AS first_date, max(value) AS last_date
FROM fields
GROUP BY ALL
