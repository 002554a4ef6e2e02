-- The straight pieces of the valid lines, from (px, py) to (qx, qy).
SELECT p.ogc_fid AS id, p.seq, p.x AS px, p.y AS py, q.x AS qx, q.y AS qy
FROM projected_road_points p
JOIN projected_road_points q ON q.ogc_fid = p.ogc_fid AND q.seq = p.seq + 1
