SELECT *, people / nullif(sum(people) OVER (PARTITION BY start_month), 0) AS month_share
FROM (
    SELECT start_month, floor(facil_y / 250000)::INT AS band, count(*) AS reservations,
        sum(people)::BIGINT AS people
    FROM stays
    GROUP BY ALL
)
