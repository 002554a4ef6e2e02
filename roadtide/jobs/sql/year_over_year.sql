WITH months AS (
    SELECT facilityid, date_trunc('month', startdate)::DATE AS start_month,
        count(*) AS reservations, sum(people)::BIGINT AS people
    FROM stays_of_both_exports
    GROUP BY ALL
)
SELECT m.*, p.people AS prior_people, (m.people - p.people) / nullif(p.people, 0) AS growth
FROM months m
LEFT JOIN months p
    ON p.facilityid = m.facilityid AND p.start_month + INTERVAL 1 YEAR = m.start_month
