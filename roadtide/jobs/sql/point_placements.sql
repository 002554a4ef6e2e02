-- Every zip point and facility position against every edge of the boundary.
WITH points AS (
    SELECT x, y FROM facility_positions UNION SELECT zip_x, zip_y FROM zip_points
)
SELECT x, y,
    CASE WHEN bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) THEN 'edge'
        WHEN count_if((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
            THEN 'inside'
        ELSE 'outside' END AS placement
FROM points LEFT JOIN boundary_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
GROUP BY x, y
