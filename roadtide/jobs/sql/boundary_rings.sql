WITH rings AS (
    SELECT ring_id, count(*) AS corners, sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS perimeter_m,
        abs(sum(x1 * y2 - x2 * y1)) / 2 AS area_m2, arg_min(x1, seq) AS x, arg_min(y1, seq) AS y,
        min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
    FROM boundary_edges
    GROUP BY ring_id
)
SELECT ring_id, corners, perimeter_m, area_m2,
    (SELECT count(*) % 2 = 1 FROM boundary_edges e
     WHERE e.ring_id != r.ring_id AND (y1 > y) != (y2 > y)
         AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) AS is_hole,
    min_x, min_y, max_x, max_y
FROM rings r
