WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY x, y) - 1 AS position
    FROM (SELECT DISTINCT kind, x, y FROM trip_places)
), starts AS (
    SELECT kind, n, k, unnest(range(k)) AS label
    FROM (SELECT kind, count(*) AS n, least(n, if(kind = 'zip', 300, 110)) AS k
          FROM ranked GROUP BY kind)
), centres AS (
    SELECT 1 AS iteration, s.kind, label, x, y
    FROM starts s JOIN ranked r ON r.kind = s.kind AND position = label * n // k
    UNION ALL
    SELECT iteration + 1, kind, label, coalesce(avg(p.x), c.x), coalesce(avg(p.y), c.y)
    FROM centres c
    LEFT JOIN (
        SELECT kind, place_id, p.x, p.y,
            min({'square': (p.x - c.x) ^ 2 + (p.y - c.y) ^ 2, 'label': label}).label AS label
        FROM trip_places p JOIN centres c USING (kind)
        GROUP BY kind, place_id, p.x, p.y
    ) p USING (kind, label)
    WHERE iteration < 10
    GROUP BY iteration, kind, label, c.x, c.y
)
SELECT kind, place_id, p.x, p.y,
    min({'square': (p.x - c.x) ^ 2 + (p.y - c.y) ^ 2, 'label': label}).label::INT AS k_clusters
FROM trip_places p JOIN centres c USING (kind)
WHERE iteration = 10
GROUP BY kind, place_id, p.x, p.y
