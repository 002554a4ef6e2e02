WITH known AS (
    SELECT file_name, line_no, true AS is_known
    FROM export_records
    NATURAL JOIN (SELECT DISTINCT coalesce(COLUMNS(* EXCLUDE ogc_fid), '') FROM raw_reservations)
)
SELECT s.*,
    CASE WHEN is_known THEN 'known' WHEN reason IS NULL THEN 'added' ELSE 'rejected' END AS outcome
FROM screened_rows s LEFT JOIN known USING (file_name, line_no)
WHERE file_name IS NOT NULL
