WITH RECURSIVE ends AS (
    SELECT road, vertex, count(*) OVER (PARTITION BY vertex) = 2 AS through FROM snapped_ends
), linked AS (
    SELECT id, id AS other FROM roads
    UNION
    SELECT id, b.road
    FROM linked JOIN ends a ON a.road = other AND a.through JOIN ends b ON b.vertex = a.vertex
), members AS (
    SELECT id, min(other) AS chain_id FROM linked GROUP BY id
), outer_ends AS (
    SELECT chain_id, min(vertex) AS vertex_a, max(vertex) AS vertex_b
    FROM members JOIN ends ON road = id AND NOT through
    GROUP BY chain_id
)
SELECT chain_id, vertex_a, vertex_b, count(*) AS n_roads, sum(length_m) AS length_m,
    sum(travel_cost) AS travel_cost
FROM members JOIN roads USING (id) LEFT JOIN outer_ends USING (chain_id)
GROUP BY ALL
