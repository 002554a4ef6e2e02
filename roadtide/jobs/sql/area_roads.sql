WITH inside AS (
    SELECT area_id, ogc_fid AS id, p.seq
    FROM projected_road_points p JOIN area_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    GROUP BY ALL
    HAVING count_if((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
), meetings AS (
    SELECT area_id, id, NULL AS seq
    FROM line_pieces JOIN area_edges
        ON least(py, qy) <= greatest(y1, y2) AND greatest(py, qy) >= least(y1, y2)
        AND least(px, qx) <= greatest(x1, x2) AND greatest(px, qx) >= least(x1, x2)
    WHERE ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1))
            * ((x2 - x1) * (qy - y1) - (y2 - y1) * (qx - x1)) <= 0
        AND ((qx - px) * (y1 - py) - (qy - py) * (x1 - px))
            * ((qx - px) * (y2 - py) - (qy - py) * (x2 - px)) <= 0
)
SELECT area_id, id, highway, length_m, count(seq)::INT AS points_inside
FROM (SELECT * FROM inside UNION ALL SELECT * FROM meetings) JOIN roads USING (id)
GROUP BY ALL
