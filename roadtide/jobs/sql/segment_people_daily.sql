-- Without wkt, whose number format is open.
SELECT d.*, start_x, start_y, end_x, end_y, length_m
FROM segment_days d JOIN travel_segments USING (trip_id, segment_no)
