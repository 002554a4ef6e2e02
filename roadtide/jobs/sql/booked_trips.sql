SELECT DISTINCT customerzip || '_' || facilityid AS trip_id_detail, customerzip, facilityid,
    zip_x, zip_y
FROM clean_reservations
WHERE facilityid != ''
