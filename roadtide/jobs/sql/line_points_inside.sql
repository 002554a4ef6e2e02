SELECT ogc_fid AS id, p.seq
FROM projected_road_points p JOIN boundary_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
GROUP BY ALL
HAVING count_if((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
    OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
        AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
