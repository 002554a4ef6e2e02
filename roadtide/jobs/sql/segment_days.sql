SELECT flow_date, trip_id, segment_no, count(*) AS reservations, sum(people)::BIGINT AS people
FROM day_states
WHERE phase = 'transit'
GROUP BY ALL
