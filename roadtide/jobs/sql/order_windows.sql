SELECT coalesce(upper(trim(facilitystate, ' ')), '') AS dest_state, window_start,
    count(*) AS reservations, sum(coalesce(t.numberofpeople, 1))::BIGINT AS people
FROM (SELECT *, orderdate::DATE - unnest(range(7))::INT AS window_start FROM typed_reservations) t
JOIN raw_reservations USING (ogc_fid)
WHERE t.orderdate IS NOT NULL AND bad_fields IS NULL
GROUP BY ALL
