WITH vertices AS (
    SELECT kind, place_id, k_clusters, if(kind = 'zip', source, target) AS vertex
    FROM assigned_places
    JOIN cluster_centroids c USING (kind, k_clusters)
    JOIN network_entries e ON e.x = c.x AND e.y = c.y
)
SELECT trip_id, agg_cost, n_roads, false AS is_new FROM trip_routes
UNION
SELECT z.k_clusters || '_' || f.k_clusters AS trip_id, agg_cost, n_roads, true
FROM judged_records
JOIN vertices z ON z.kind = 'zip' AND z.place_id = customerzip
JOIN vertices f ON f.kind = 'facility' AND f.place_id = facilityid
JOIN hours_to_destinations h ON h.destination = f.vertex AND h.vertex = z.vertex
WHERE outcome = 'added' AND n_roads > 0 AND trip_id NOT IN (SELECT trip_id FROM trip_routes)
