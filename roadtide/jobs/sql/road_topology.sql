SELECT id, a.vertex AS source, b.vertex AS target, travel_cost
FROM roads
JOIN snapped_ends a ON a.road = id AND a.end_no = 0
JOIN snapped_ends b ON b.road = id AND b.end_no = 1
