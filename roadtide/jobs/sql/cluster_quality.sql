WITH to_clusters AS (
    SELECT kind, p.place_id, p.k_clusters = q.k_clusters AS own, q.k_clusters,
        avg((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) AS square
    FROM fixed_start_clusters p JOIN fixed_start_clusters q USING (kind)
    WHERE p.place_id != q.place_id
    GROUP BY kind, p.place_id, p.k_clusters, q.k_clusters
), scores AS (
    SELECT kind, place_id, min(square) FILTER (own) AS a, min(square) FILTER (NOT own) AS b,
        (b - a) / nullif(greatest(a, b), 0) AS score
    FROM to_clusters
    GROUP BY kind, place_id
)
SELECT kind, k_clusters, places,
    avg(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2)) AS mean_offset_m,
    max(sqrt((p.x - c.x) ^ 2 + (p.y - c.y) ^ 2)) AS max_offset_m,
    avg(coalesce(score, 0)) AS silhouette
FROM fixed_start_clusters p
JOIN cluster_centroids c USING (kind, k_clusters)
LEFT JOIN scores USING (kind, place_id)
GROUP BY ALL
