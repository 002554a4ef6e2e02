SELECT trip_id, agg_cost,
    1 + (agg_cost >= 9)::INT + (agg_cost >= 18)::INT + (agg_cost >= 27)::INT AS num_days_drivng,
    [[], [0.5], [0.33, 0.66], [0.25, 0.5, 0.75]][num_days_drivng]::DOUBLE[] AS cuts
FROM trip_routes
