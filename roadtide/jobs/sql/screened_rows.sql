SELECT t.*, f.x AS facil_x, f.y AS facil_y, zip_x, zip_y, facility.placement AS facility_placement,
    CASE WHEN bad_fields IS NOT NULL THEN 'malformed'
        WHEN customerzip IS NULL OR customerzip = '' THEN 'no_zip'
        WHEN zip_key IS NULL THEN 'unknown_zip'
        WHEN f.x IS NULL THEN 'no_facility_point'
        WHEN facility.placement = 'outside' THEN 'facility_outside'
        WHEN home.placement = 'outside' THEN 'zip_outside' END AS reason
FROM typed_rows t
LEFT JOIN facility_positions f USING (facilitylongitude, facilitylatitude)
LEFT JOIN zip_points ON zip_key = customerzip
LEFT JOIN point_placements facility ON facility.x = f.x AND facility.y = f.y
LEFT JOIN point_placements home ON home.x = zip_x AND home.y = zip_y
