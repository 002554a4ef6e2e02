SELECT trip_id, agg_cost, n_roads,
    if(trip_id IN (SELECT trip_id FROM trip_endpoints ORDER BY trip_id LIMIT 9), 'trial', 'bulk')
        AS stage
FROM trip_routes
