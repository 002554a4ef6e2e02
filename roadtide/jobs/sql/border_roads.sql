WITH meetings AS (
    SELECT id, ring_id, count(DISTINCT e.seq) AS edges_met
    FROM line_pieces JOIN boundary_edges e
        ON least(py, qy) <= greatest(y1, y2) AND greatest(py, qy) >= least(y1, y2)
        AND least(px, qx) <= greatest(x1, x2) AND greatest(px, qx) >= least(x1, x2)
    WHERE ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1))
            * ((x2 - x1) * (qy - y1) - (y2 - y1) * (qx - x1)) <= 0
        AND ((qx - px) * (y1 - py) - (qy - py) * (x1 - px))
            * ((qx - px) * (y2 - py) - (qy - py) * (x2 - px)) <= 0
    GROUP BY ALL
)
SELECT id, ring_id, highway, edges_met, n_points::INT AS n_points,
    (SELECT count(*) FROM line_points_inside i WHERE i.id = m.id)::INT AS points_inside
FROM meetings m JOIN major_lines ON ogc_fid = id JOIN decoded_lines USING (ogc_fid)
