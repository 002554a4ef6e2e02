SELECT facilityid, count(*) AS reservations, sum(people)::BIGINT AS people,
    count(DISTINCT customerzip) AS origin_zips,
    list(distance_m ORDER BY distance_m)[ceil(0.5 * count(*))::INT] AS median_distance_m,
    list(distance_m ORDER BY distance_m)[ceil(0.75 * count(*))::INT] AS p75_distance_m,
    first(customerzip ORDER BY zip_people DESC, customerzip) AS top_zip,
    max(zip_people)::BIGINT AS top_zip_people
FROM (SELECT *, sum(people) OVER (PARTITION BY facilityid, customerzip) AS zip_people FROM stays)
GROUP BY facilityid
