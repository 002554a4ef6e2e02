WITH measured AS (
    SELECT id, count(*)::INT + 1 AS n_points,
        sum(sqrt((qx - px) ^ 2 + (qy - py) ^ 2) ORDER BY seq) AS length_m
    FROM line_pieces
    WHERE id IN (SELECT id FROM line_points_inside UNION SELECT id FROM border_roads)
    GROUP BY id
)
SELECT id, osm_id, name, highway, other_tags, n_points, length_m,
    MAP {'motorway': 120701, 'trunk': 96560, 'primary': 96560, 'secondary': 72420,
        'tertiary': 64373}[replace(highway, '_link', '')] AS estimated_speed,
    length_m / estimated_speed AS travel_cost
FROM measured JOIN major_lines ON ogc_fid = id
