SELECT zip_k_clusters, facil_k_clusters, start_month, count(*) AS reservations,
    sum(s.people)::BIGINT AS people,
    sum(s.people) / nullif(sum(sum(s.people)) OVER (PARTITION BY zip_k_clusters, start_month), 0)
        AS origin_share
FROM stays s JOIN unique_trips USING (customerzip, facilityid)
GROUP BY zip_k_clusters, facil_k_clusters, start_month
