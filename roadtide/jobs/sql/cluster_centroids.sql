SELECT kind, k_clusters, count(*) AS places, count(*) FILTER (is_first) AS n_points,
    avg(x) FILTER (is_first) AS x, avg(y) FILTER (is_first) AS y, avg(x) AS mean_x, avg(y) AS mean_y
FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, x, y) = 1 AS is_first FROM fixed_start_clusters
)
GROUP BY kind, k_clusters
