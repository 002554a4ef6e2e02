SELECT *, if(enddate > startdate, enddate, startdate + 1) AS stay_end,
    (stay_end - startdate)::INT AS stay_days, coalesce(numberofpeople, 1) AS people,
    (startdate - orderdate::DATE)::INT AS lead_days,
    sqrt((zip_x - facil_x) ^ 2 + (zip_y - facil_y) ^ 2) AS distance_m,
    date_trunc('month', startdate)::DATE AS start_month
FROM clean_reservations
WHERE startdate IS NOT NULL AND facilityid != ''
