-- Without row_number, whose order is open.
SELECT ogc_fid, parentlocation, park, sitetype, usetype, inventorytype, facilityid, facilityzip,
    facilitystate, customerzip, customerstate, customercountry, startdate, enddate, orderdate,
    nights, numberofpeople, facil_x, facil_y, zip_x, zip_y
FROM screened_reservations
WHERE reason IS NULL
