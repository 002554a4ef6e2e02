WITH RECURSIVE spans AS (
    SELECT trip_id, 1 AS low, n_points AS high FROM merged_route_lines
    UNION ALL
    SELECT trip_id, unnest([low, point_no]), unnest([point_no, high])
    FROM (
        SELECT s.*, m.point_no,
            least(1, greatest(0, ((m.x - p.x) * (q.x - p.x) + (m.y - p.y) * (q.y - p.y))
                / nullif((q.x - p.x) ^ 2 + (q.y - p.y) ^ 2, 0))) AS t,
            sqrt((p.x + t * (q.x - p.x) - m.x) ^ 2 + (p.y + t * (q.y - p.y) - m.y) ^ 2) AS gap
        FROM spans s
        JOIN route_points p ON p.trip_id = s.trip_id AND p.point_no = low
        JOIN route_points q ON q.trip_id = s.trip_id AND q.point_no = high
        JOIN route_points m ON m.trip_id = s.trip_id AND m.point_no > low AND m.point_no < high
        WHERE gap > 100000
        QUALIFY row_number() OVER (PARTITION BY s.trip_id, low ORDER BY gap DESC, m.point_no) = 1
    )
)
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY point_no)::INT AS seq,
    point_no, x, y
FROM (SELECT DISTINCT trip_id, unnest([low, high]) AS point_no FROM spans)
JOIN route_points USING (trip_id, point_no)
