SELECT ogc_fid, facilityid, customerzip, startdate, stay_end, stay_days, people, lead_days,
    distance_m
FROM stays
