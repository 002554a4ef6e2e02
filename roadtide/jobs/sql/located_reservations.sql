SELECT ogc_fid, facilityid, customerzip, startdate, enddate, orderdate, numberofpeople,
    facil_x, facil_y, zip_x, zip_y
FROM clean_reservations
