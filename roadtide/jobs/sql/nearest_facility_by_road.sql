SELECT place_id AS customerzip, best.facilityid, best.agg_cost
FROM nearest_roads
LEFT JOIN (
    SELECT h.vertex, min({'agg_cost': agg_cost, 'facilityid': place_id}) AS best
    FROM hours_to_destinations h
    JOIN nearest_roads f ON f.kind = 'facility' AND f.vertex = h.destination
    GROUP BY h.vertex
) USING (vertex)
WHERE kind = 'zip'
