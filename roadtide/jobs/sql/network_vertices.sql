SELECT a.vertex, arg_min(a.x, a.end_rank) AS x, arg_min(a.y, a.end_rank) AS y,
    count(DISTINCT a.end_rank) AS degree,
    (SELECT count(*) FROM undirected_edges WHERE from_vertex = a.vertex) AS neighbours,
    max(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) AS spread_m, spread_m > 300 AS too_wide
FROM snapped_ends a JOIN snapped_ends b ON a.vertex = b.vertex
GROUP BY a.vertex
