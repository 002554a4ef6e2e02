SELECT a.road AS road_a, a.end_no AS end_a, b.road AS road_b, b.end_no AS end_b,
    sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m
FROM road_ends a JOIN road_ends b ON b.x >= a.x - 151 AND b.x <= a.x + 151
WHERE a.end_rank < b.end_rank AND distance_m <= 150
