SELECT facilityid, count(*) AS reservations, count(*) FILTER (lead_days < 0) AS booked_after_start,
    avg(lead_days) AS mean_days, min(lead_days) AS min_days,
    list(lead_days ORDER BY lead_days)[ceil(0.25 * count(*))::INT] AS p25_days,
    list(lead_days ORDER BY lead_days)[ceil(0.5 * count(*))::INT] AS p50_days,
    list(lead_days ORDER BY lead_days)[ceil(0.75 * count(*))::INT] AS p75_days,
    max(lead_days) AS max_days
FROM stays
WHERE lead_days IS NOT NULL
GROUP BY facilityid
