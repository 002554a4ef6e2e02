SELECT from_vertex, to_vertex, first(id ORDER BY travel_cost, id) AS road_id,
    min(travel_cost) AS travel_cost, count(*) AS n_roads
FROM (
    SELECT *, unnest([source, target]) AS from_vertex, unnest([target, source]) AS to_vertex
    FROM road_topology
    WHERE source != target
)
GROUP BY ALL
