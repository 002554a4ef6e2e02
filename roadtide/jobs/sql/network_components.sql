WITH RECURSIVE lowest (vertex, component) USING KEY (vertex) AS (
    SELECT DISTINCT vertex, vertex FROM snapped_ends
    UNION
    SELECT to_vertex, min(l.component)
    FROM lowest l
    JOIN undirected_edges ON from_vertex = l.vertex
    JOIN recurring.lowest known ON known.vertex = to_vertex
    WHERE l.component < known.component
    GROUP BY to_vertex
), sizes AS (
    SELECT component, count(DISTINCT vertex) AS n_vertices, count(id) AS n_roads
    FROM lowest LEFT JOIN road_topology ON source = vertex
    GROUP BY component
)
SELECT vertex, component, n_vertices, n_roads,
    rank() OVER (ORDER BY n_vertices DESC, component) = 1 AS is_main
FROM lowest JOIN sizes USING (component)
