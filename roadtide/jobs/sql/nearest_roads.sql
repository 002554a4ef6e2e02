SELECT kind, place_id, road_id, distance_m, if(kind = 'zip', source, target) AS vertex
FROM trip_places LEFT JOIN network_entries USING (x, y)
