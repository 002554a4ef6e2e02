-- The points of each merged line, with the distance from the point before.
WITH listed AS (
    SELECT trip_id, s.seq, if(node = source, p.seq, -p.seq) AS along, x, y
    FROM route_steps s
    JOIN road_topology ON id = edge
    JOIN projected_road_points p ON ogc_fid = edge
), stepped AS (
    SELECT *, sqrt((x - lag(x) OVER line) ^ 2 + (y - lag(y) OVER line) ^ 2) AS step_m
    FROM listed
    WINDOW line AS (PARTITION BY trip_id ORDER BY seq, along)
)
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY seq, along)::INT AS point_no,
    x, y, step_m
FROM stepped
WHERE step_m IS DISTINCT FROM 0
