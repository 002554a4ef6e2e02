SELECT area_id, start_month, count(*) AS reservations,
    sum(if(lives AND visits, people, 0))::BIGINT AS internal_people,
    sum(if(lives AND NOT visits, people, 0))::BIGINT AS outbound_people,
    sum(if(visits AND NOT lives, people, 0))::BIGINT AS inbound_people
FROM stays JOIN reservation_areas USING (ogc_fid)
GROUP BY ALL
