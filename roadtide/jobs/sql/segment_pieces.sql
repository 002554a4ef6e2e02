-- The straight pieces of the simplified lines, clipped to each driving day.
WITH pieces AS (
    SELECT p.trip_id, p.seq, p.x, p.y, q.x - p.x AS dx, q.y - p.y AS dy,
        sqrt(dx ^ 2 + dy ^ 2) AS size,
        sum(size) OVER (PARTITION BY p.trip_id ORDER BY p.seq) - size AS before_m,
        sum(size) OVER (PARTITION BY p.trip_id) AS total
    FROM simplified_routes p
    JOIN simplified_routes q ON q.trip_id = p.trip_id AND q.seq = p.seq + 1
), clipped AS (
    SELECT *, greatest(0, (low * total - before_m) / size) AS t0,
        least(1, (high * total - before_m) / size) AS t1
    FROM pieces JOIN (
        SELECT trip_id, unnest(generate_series(1, num_days_drivng))::INT AS segment_no,
            unnest(list_prepend(0, cuts)) AS low, unnest(list_append(cuts, 1)) AS high
        FROM route_days
    ) USING (trip_id)
)
SELECT trip_id, segment_no, seq, x + t0 * dx AS px, y + t0 * dy AS py,
    x + t1 * dx AS qx, y + t1 * dy AS qy, (t1 - t0) * size AS length_m
FROM clipped
WHERE t0 < t1
