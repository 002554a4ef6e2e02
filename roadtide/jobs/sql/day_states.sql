SELECT ogc_fid, startdate + shift AS flow_date,
    CASE WHEN shift >= 0 THEN 'destination' WHEN shift >= -num_days_drivng THEN 'transit'
        ELSE 'origin' END AS phase,
    if(phase = 'transit', shift + num_days_drivng + 1, NULL) AS segment_no,
    trip_id, customerzip, facilityid, numberofpeople AS people
FROM (
    SELECT *,
        unnest(range(-num_days_drivng - 1, greatest(enddate::DATE - startdate, 1)))::INT AS shift
    FROM master_trips
    WHERE startdate IS NOT NULL
)
