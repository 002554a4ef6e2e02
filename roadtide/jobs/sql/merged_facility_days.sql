SELECT facilityid, startdate + shift AS flow_date, count(*) AS reservations,
    sum(people)::BIGINT AS people, sum(if(shift = 0, people, 0))::BIGINT AS arriving_people,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM (SELECT *, unnest(range(stay_days))::INT AS shift FROM stays_of_both_exports)
GROUP BY ALL
