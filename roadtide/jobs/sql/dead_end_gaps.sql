WITH gaps AS (
    SELECT vertex, road, x, y, id,
        least(1, greatest(0, ((x - px) * (qx - px) + (y - py) * (qy - py))
            / nullif((qx - px) ^ 2 + (qy - py) ^ 2, 0))) AS t,
        sqrt((px + t * (qx - px) - x) ^ 2 + (py + t * (qy - py) - y) ^ 2) AS gap
    FROM (SELECT * FROM snapped_ends QUALIFY count(*) OVER (PARTITION BY vertex) = 1)
    JOIN line_pieces ON x >= least(px, qx) - 151 AND x <= greatest(px, qx) + 151
    WHERE id != road AND id IN (SELECT id FROM roads)
    QUALIFY gap <= min(gap) OVER (PARTITION BY vertex) + 0.001
)
SELECT vertex, road AS road_id, x, y, min(id) AS near_road_id, min(gap) AS gap_m
FROM gaps
GROUP BY ALL
HAVING gap_m <= 150
