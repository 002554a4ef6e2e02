SELECT ogc_fid, customerzip, facilityid, reason, bad_fields
FROM screened_reservations
WHERE reason IS NOT NULL
