SELECT id AS road, (seq > 1)::INT AS end_no, x, y, row_number() OVER (ORDER BY id, seq) AS end_rank
FROM roads JOIN projected_road_points ON ogc_fid = id
WHERE seq IN (1, n_points)
