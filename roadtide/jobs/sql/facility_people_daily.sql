SELECT facilityid, startdate + shift AS flow_date, count(*) AS reservations,
    sum(people)::BIGINT AS people, sum(if(shift = 0, people, 0))::BIGINT AS arriving_people
FROM (SELECT *, unnest(range(stay_days))::INT AS shift FROM stays)
GROUP BY ALL
