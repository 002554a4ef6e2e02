SELECT id, highway, count(DISTINCT trip_id) AS trips, count(*) AS reservations,
    sum(numberofpeople)::BIGINT AS people, sum(numberofpeople * r.travel_cost) AS person_hours
FROM route_steps JOIN roads r ON id = edge JOIN master_trips USING (trip_id)
GROUP BY ALL
