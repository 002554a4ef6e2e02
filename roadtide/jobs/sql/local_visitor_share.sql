SELECT coalesce(facilityid, '') AS facilityid, count(*) AS reservations,
    sum(numberofpeople)::BIGINT AS people,
    sum(if(num_days_drivng = 1, numberofpeople, 0))::BIGINT AS local_people,
    local_people / nullif(people, 0) AS local_share
FROM master_trips m
GROUP BY ROLLUP (m.facilityid)
HAVING count(*) > 0
