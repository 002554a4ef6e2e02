SELECT trip_id, agg_cost, count(*)::INT AS n_points, sum(step_m) AS length_m,
    arg_min(x, point_no) AS start_x, arg_min(y, point_no) AS start_y,
    arg_max(x, point_no) AS end_x, arg_max(y, point_no) AS end_y
FROM route_points JOIN trip_routes USING (trip_id)
GROUP BY ALL
