WITH calendar AS (
    SELECT unnest(generate_series(min(flow_date), max(flow_date), INTERVAL 1 DAY))::DATE
        AS flow_date
    FROM day_states
)
SELECT flow_date, row_number() OVER (ORDER BY flow_date)::INT AS frame_no,
    count(DISTINCT customerzip) FILTER (phase = 'origin') AS origin_marks,
    count(DISTINCT (trip_id, segment_no)) FILTER (phase = 'transit') AS transit_marks,
    count(DISTINCT facilityid) FILTER (phase = 'destination') AS destination_marks,
    sum(if(phase = 'origin', people, 0))::BIGINT AS origin_people,
    sum(if(phase = 'transit', people, 0))::BIGINT AS transit_people,
    sum(if(phase = 'destination', people, 0))::BIGINT AS destination_people
FROM calendar LEFT JOIN day_states USING (flow_date)
GROUP BY flow_date
