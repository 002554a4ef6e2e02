SELECT *, people_days / nullif(avg(people_days) OVER (PARTITION BY facilityid), 0) AS pulse
FROM (
    SELECT facilityid, iso_weekday,
        sum(if(isodow(flow_date) = iso_weekday, people, 0))::BIGINT AS people_days,
        sum(if(isodow(flow_date) = iso_weekday, arriving_people, 0))::BIGINT AS arriving_people
    FROM (SELECT *, unnest(range(1, 8))::INT AS iso_weekday FROM facility_people_daily)
    GROUP BY ALL
)
