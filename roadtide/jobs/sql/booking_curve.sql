SELECT facilityid, start_month, days_ahead, sum(s.people)::BIGINT AS people,
    sum(if(lead_days >= days_ahead, s.people, 0))::BIGINT AS booked_people,
    booked_people / nullif(sum(s.people), 0) AS booked_share
FROM (SELECT *, unnest([0, 1, 7, 14, 30, 60, 90, 180]) AS days_ahead FROM stays) s
WHERE lead_days IS NOT NULL
GROUP BY facilityid, start_month, days_ahead
