SELECT count(*) AS reservations, count(DISTINCT customerzip) AS zips,
    count(DISTINCT facilityid) AS facilities, count(DISTINCT trip_id_detail) AS detailed_trips,
    count(DISTINCT trip_id) AS cluster_trips, detailed_trips / nullif(cluster_trips, 0) AS reduction
FROM clean_reservations JOIN unique_trips USING (customerzip, facilityid)
WHERE facilityid != ''
