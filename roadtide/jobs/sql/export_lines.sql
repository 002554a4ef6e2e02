SELECT DISTINCT *,
    CASE WHEN line_no = 1 THEN 'header'
        WHEN (csv_line || ',') SIMILAR TO '(("([^"]|"")*"|[^,"]*),){18}' THEN 'record'
        ELSE 'broken' END AS line_kind
FROM reservation_csv
