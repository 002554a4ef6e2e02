WITH points AS (
    SELECT DISTINCT 'facility' AS kind, facilityid AS place_id, x, y
    FROM typed_reservations
    JOIN facility_positions USING (facilitylongitude, facilitylatitude)
    JOIN raw_reservations USING (ogc_fid)
    WHERE facilityid != ''
    UNION ALL
    SELECT 'zip', zip_key, zip_x, zip_y FROM zip_points
)
SELECT kind, place_id,
    row_number() OVER (PARTITION BY kind, place_id ORDER BY x, y)::INT AS point_no, x, y, placement
FROM points JOIN point_placements USING (x, y)
