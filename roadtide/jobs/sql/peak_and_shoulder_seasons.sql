SELECT * EXCLUDE busiest, if(busiest > 0, people_days / busiest, NULL) AS peak_ratio,
    CASE WHEN peak_ratio >= 0.75 THEN 'peak' WHEN peak_ratio >= 0.25 THEN 'shoulder'
        ELSE 'off' END AS season
FROM (
    SELECT facilityid, date_trunc('month', flow_date)::DATE AS stay_month,
        sum(people)::BIGINT AS people_days,
        max(people_days) OVER (PARTITION BY facilityid) AS busiest
    FROM facility_people_daily
    GROUP BY facilityid, stay_month
)
