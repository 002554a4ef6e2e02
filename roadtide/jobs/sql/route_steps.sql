WITH RECURSIVE next_roads AS MATERIALIZED (
    SELECT here.destination, from_vertex, min(road_id) AS road_id,
        arg_min(to_vertex, road_id) AS to_vertex, arg_min(travel_cost, road_id) AS travel_cost
    FROM hours_to_destinations here
    JOIN undirected_edges ON from_vertex = here.vertex
    JOIN hours_to_destinations there
        ON there.destination = here.destination AND there.vertex = to_vertex
    WHERE here.destination IN (SELECT destination FROM trip_endpoints)
        AND there.agg_cost + travel_cost = here.agg_cost AND there.n_roads + 1 = here.n_roads
    GROUP BY ALL
), walk AS (
    SELECT trip_id, destination, 0 AS seq, origin AS node, 0::BIGINT AS edge, origin AS next_node,
        0::DOUBLE AS travel_cost, 0::DOUBLE AS elapsed_cost
    FROM trip_endpoints
    UNION ALL
    SELECT trip_id, w.destination, seq + 1, from_vertex, road_id, to_vertex, n.travel_cost,
        elapsed_cost + n.travel_cost
    FROM walk w JOIN next_roads n ON n.destination = w.destination AND from_vertex = next_node
)
SELECT * EXCLUDE destination FROM walk WHERE seq > 0
