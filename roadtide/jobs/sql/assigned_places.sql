WITH added AS (
    SELECT kind, place_id, min(point)[1] AS x, min(point)[2] AS y
    FROM (
        SELECT unnest(['zip', 'facility']) AS kind, unnest([customerzip, facilityid]) AS place_id,
            unnest([[zip_x, zip_y], [facil_x, facil_y]]) AS point
        FROM judged_records
        WHERE outcome = 'added'
    )
    WHERE place_id != ''
    GROUP BY ALL
)
SELECT kind, place_id, known.x IS NULL AS is_new,
    coalesce(known.x, a.x) AS x, coalesce(known.y, a.y) AS y,
    coalesce(known.k_clusters, (
        SELECT k_clusters FROM cluster_centroids c WHERE c.kind = a.kind
        ORDER BY (c.x - a.x) ^ 2 + (c.y - a.y) ^ 2, k_clusters LIMIT 1
    )) AS k_clusters
FROM added a LEFT JOIN fixed_start_clusters known USING (kind, place_id)
