SELECT ogc_fid, seq, longitude, latitude, k * cos(north) * sin(east) AS x,
    k * sqrt(0.5) * (sin(north) - cos(north) * cos(east)) AS y
FROM (
    SELECT *, radians(longitude + 100) AS east, radians(latitude) AS north,
        6370997 * sqrt(2 / (1 + sqrt(0.5) * (sin(north) + cos(north) * cos(east)))) AS k
    FROM (
        SELECT ogc_fid, unnest(generate_series(1, n_points))::INT AS seq,
            unnest(degrees[1:-1:2]) AS longitude, unnest(degrees[2:-1:2]) AS latitude
        FROM decoded_lines
        WHERE fault IS NULL
    )
)
