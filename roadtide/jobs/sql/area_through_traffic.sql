SELECT area_id, count(*) AS reservations, sum(numberofpeople)::BIGINT AS people,
    sum(if(lives IS NULL, numberofpeople, 0))::BIGINT AS through_people
FROM (SELECT DISTINCT trip_id, area_id FROM route_steps JOIN area_roads ON id = edge)
JOIN master_trips USING (trip_id)
LEFT JOIN reservation_areas USING (ogc_fid, area_id)
GROUP BY area_id
