-- The nearest road, and its two vertices, for the point of every place and centroid.
WITH gaps AS (
    SELECT x, y, id,
        least(1, greatest(0, ((x - px) * (qx - px) + (y - py) * (qy - py))
            / nullif((qx - px) ^ 2 + (qy - py) ^ 2, 0))) AS t,
        sqrt((px + t * (qx - px) - x) ^ 2 + (py + t * (qy - py) - y) ^ 2) AS gap
    FROM (SELECT x, y FROM trip_places UNION SELECT x, y FROM cluster_centroids)
    JOIN line_pieces ON x >= least(px, qx) - 100001 AND x <= greatest(px, qx) + 100001
        AND y >= least(py, qy) - 100001 AND y <= greatest(py, qy) + 100001
    WHERE id IN (SELECT id FROM roads)
), least_gaps AS (
    SELECT x, y, min(gap) AS distance_m FROM gaps GROUP BY ALL HAVING distance_m <= 100000
)
SELECT x, y, road_id, distance_m, source, target
FROM (
    SELECT x, y, distance_m, min(id) AS road_id
    FROM gaps JOIN least_gaps USING (x, y)
    WHERE gap <= distance_m + 0.001
    GROUP BY ALL
)
JOIN road_topology ON id = road_id
