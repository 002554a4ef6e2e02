-- Without wkt, whose number format is open.
SELECT trip_id, segment_no, agg_cost, num_days_drivng,
    arg_min(px, seq) AS start_x, arg_min(py, seq) AS start_y,
    arg_max(qx, seq) AS end_x, arg_max(qy, seq) AS end_y, sum(length_m) AS length_m
FROM segment_pieces JOIN route_days USING (trip_id)
GROUP BY ALL
