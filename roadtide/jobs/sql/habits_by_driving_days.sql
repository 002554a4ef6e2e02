SELECT *, people / nullif(sum(people) OVER (PARTITION BY num_days_drivng), 0) AS weekday_share
FROM (
    SELECT num_days_drivng, isodow(s.startdate)::INT AS iso_weekday, count(*) AS reservations,
        sum(people)::BIGINT AS people, avg(stay_days) AS mean_stay_days,
        avg(lead_days) AS mean_lead_days
    FROM stays s JOIN master_trips USING (ogc_fid)
    GROUP BY ALL
)
