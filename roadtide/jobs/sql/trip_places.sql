WITH ends AS (
    SELECT 'zip' AS kind, customerzip AS place_id, [zip_x, zip_y] AS point FROM clean_reservations
    UNION ALL
    SELECT 'facility', facilityid, [facil_x, facil_y] FROM clean_reservations WHERE facilityid != ''
)
SELECT kind, place_id, min(point)[1] AS x, min(point)[2] AS y, count(DISTINCT point) AS n_points,
    count(*) AS reservations
FROM ends
GROUP BY kind, place_id
