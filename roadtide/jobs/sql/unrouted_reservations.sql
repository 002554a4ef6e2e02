SELECT ogc_fid, trip_id,
    CASE WHEN t.facilityid = '' THEN 'no_facility' WHEN origin IS NULL THEN 'no_road'
        WHEN origin = destination THEN 'same_vertex' ELSE 'unreachable' END AS reason,
    coalesce(numberofpeople, 1) AS people
FROM clean_reservations r
JOIN unique_trips t ON trip_id_detail = concat(r.customerzip, '_', r.facilityid)
LEFT JOIN trip_endpoints USING (trip_id)
WHERE trip_id NOT IN (SELECT trip_id FROM trip_routes)
