SELECT file_name, count(*) AS n_lines, count(*) FILTER (line_kind = 'record') AS n_records,
    count(*) FILTER (line_kind = 'broken') AS n_broken, max(line_no) AS last_line_no,
    min(line_no) FILTER (line_kind = 'broken') AS first_broken_line
FROM export_lines
GROUP BY file_name
