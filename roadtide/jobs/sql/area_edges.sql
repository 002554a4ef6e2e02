SELECT area_id, seq, x AS x1, y AS y1,
    coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2,
    coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
FROM focus_areas
WINDOW ring AS (PARTITION BY area_id ORDER BY seq)
