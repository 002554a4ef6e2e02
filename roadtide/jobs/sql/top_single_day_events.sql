SELECT row_number() OVER (ORDER BY people DESC, startdate, facilityid)::INT AS event_rank, *
FROM (
    SELECT facilityid, startdate, count(*) AS reservations, sum(people)::BIGINT AS people,
        count(DISTINCT customerzip) AS origin_zips, avg(distance_m) AS mean_distance_m
    FROM stays
    GROUP BY ALL
)
QUALIFY event_rank <= 10
