SELECT ogc_fid, startdate, enddate, orderdate, numberofpeople, facilitylongitude, facilitylatitude,
    bad_fields
FROM typed_rows
WHERE file_name IS NULL
