-- A piece crosses a cell of its bounding box unless all four corners lie on one side of it.
WITH boxes AS (
    SELECT *, unnest(generate_series(floor(least(py, qy) / 50000)::INT,
        floor(greatest(py, qy) / 50000)::INT)) AS cell_y
    FROM (
        SELECT *, unnest(generate_series(floor(least(px, qx) / 50000)::INT,
            floor(greatest(px, qx) / 50000)::INT)) AS cell_x
        FROM segment_pieces
    )
), crossed AS (
    SELECT DISTINCT trip_id, segment_no, cell_x, cell_y
    FROM boxes
    WHERE abs((qx - px) * ((cell_y + 0.5) * 50000 - py) - (qy - py) * ((cell_x + 0.5) * 50000 - px))
        <= 25000 * (abs(qx - px) + abs(qy - py))
), additions AS (
    SELECT flow_date, cell_x, cell_y, 0 AS staying, people AS driving
    FROM segment_days JOIN crossed USING (trip_id, segment_no)
    UNION ALL
    SELECT flow_date, floor(facil_x / 50000), floor(facil_y / 50000), people, 0
    FROM day_states JOIN master_trips USING (ogc_fid)
    WHERE phase = 'destination'
)
SELECT flow_date, cell_x::INT AS cell_x, cell_y::INT AS cell_y,
    sum(staying)::BIGINT AS destination_people, sum(driving)::BIGINT AS transit_people
FROM additions
GROUP BY ALL
