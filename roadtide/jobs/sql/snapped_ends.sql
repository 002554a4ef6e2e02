-- Each road end with its vertex: the earliest end that a chain of close pairs leads to, ranked.
WITH RECURSIVE near AS (
    SELECT a.end_rank AS here, b.end_rank AS there
    FROM road_ends a JOIN road_ends b ON b.x >= a.x - 151 AND b.x <= a.x + 151
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 150
), chained AS (
    SELECT here, there FROM near
    UNION
    SELECT c.here, n.there FROM chained c JOIN near n ON n.here = c.there
)
SELECT e.*, dense_rank() OVER (ORDER BY earliest) AS vertex
FROM road_ends e
JOIN (SELECT here, min(there) AS earliest FROM chained GROUP BY here) ON here = end_rank
