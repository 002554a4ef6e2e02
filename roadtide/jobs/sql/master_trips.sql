-- Without row_number, whose order is open.
SELECT ogc_fid, trip_id, agg_cost, num_days_drivng,
    r.* EXCLUDE (ogc_fid, facilityzip, customercountry, nights) REPLACE (
        coalesce(enddate, startdate + 1)::TIMESTAMP AS enddate,
        coalesce(numberofpeople, 1) AS numberofpeople)
FROM clean_reservations r
JOIN unique_trips USING (customerzip, facilityid)
JOIN route_days USING (trip_id)
