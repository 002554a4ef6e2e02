-- The least hours and roads from every vertex to every destination, relaxed until nothing improves.
WITH RECURSIVE best (destination, vertex, agg_cost, n_roads) USING KEY (destination, vertex) AS (
    SELECT vertex, vertex, 0::DOUBLE, 0
    FROM (SELECT vertex FROM nearest_roads WHERE kind = 'facility' AND vertex IS NOT NULL
          UNION SELECT destination FROM trip_endpoints)
    UNION
    SELECT b.destination, to_vertex, min(b.agg_cost + travel_cost), min(b.n_roads) + 1
    FROM best b
    JOIN undirected_edges ON from_vertex = b.vertex
    LEFT JOIN recurring.best known ON known.destination = b.destination AND known.vertex = to_vertex
    WHERE known.vertex IS NULL OR b.agg_cost + travel_cost < known.agg_cost
    GROUP BY b.destination, to_vertex
)
SELECT * FROM best
