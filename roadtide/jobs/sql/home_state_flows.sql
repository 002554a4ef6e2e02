SELECT coalesce(upper(trim(customerstate, ' ')), '') AS home_state, flow_date, phase,
    if(phase = 'transit', d.trip_id || ':' || segment_no, d.facilityid) AS mark,
    count(*) AS reservations, sum(people)::BIGINT AS people
FROM day_states d JOIN master_trips USING (ogc_fid)
WHERE phase != 'origin'
GROUP BY ALL
