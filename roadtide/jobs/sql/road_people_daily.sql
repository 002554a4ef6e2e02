WITH shares AS (
    SELECT trip_id, id, coalesce(sum(r.length_m) OVER earlier, 0) / t.length_m AS share
    FROM route_steps JOIN roads r ON id = edge JOIN trip_routes t USING (trip_id)
    WINDOW earlier AS (
        PARTITION BY trip_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), road_days AS (
    SELECT trip_id, id, 1 + len(list_filter(cuts, lambda cut: cut <= share)) AS segment_no
    FROM shares JOIN route_days USING (trip_id)
)
SELECT id, flow_date, count(*) AS reservations, sum(people)::BIGINT AS people
FROM road_days JOIN day_states USING (trip_id, segment_no)
GROUP BY ALL
