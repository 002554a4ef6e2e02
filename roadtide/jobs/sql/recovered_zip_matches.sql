SELECT ogc_fid, customerzip, zip_key, z.zip_x, z.zip_y,
    coalesce(bad_fields IS NULL AND facility_placement != 'outside' AND placement != 'outside',
        false) AS would_be_kept
FROM screened_reservations r
JOIN zip_points z
    ON zip_key = TRY_CAST(regexp_extract(customerzip, '^ *(\d{1,5})(-\d{4})? *$', 1) AS INT)::TEXT
JOIN point_placements ON x = z.zip_x AND y = z.zip_y
WHERE r.zip_x IS NULL
