SELECT *
FROM (
    SELECT 'zip_key' AS key_name, zip_key AS key_value, source_rows AS n_found FROM zip_points
    UNION ALL
    SELECT 'facilityid', place_id, n_points FROM trip_places WHERE kind = 'facility'
    UNION ALL
    SELECT 'trip_id_detail', concat(customerzip, '_', facilityid),
        count(DISTINCT (facil_x, facil_y))
    FROM clean_reservations GROUP BY ALL
    UNION ALL
    SELECT 'osm_id', osm_id, count(*) FROM roads GROUP BY ALL
)
WHERE n_found > 1
