-- Each reservation with each area that holds its home, its facility or both.
WITH inside AS (
    SELECT area_id, x, y
    FROM point_placements JOIN area_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    GROUP BY ALL
    HAVING count_if((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT ogc_fid, area_id, bool_or(is_home) AS lives, bool_or(NOT is_home) AS visits
FROM (
    SELECT ogc_fid, unnest([true, false]) AS is_home,
        unnest([zip_x, facil_x]) AS x, unnest([zip_y, facil_y]) AS y
    FROM clean_reservations
)
JOIN inside USING (x, y)
GROUP BY ALL
