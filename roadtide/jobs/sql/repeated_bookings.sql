SELECT first_fid, last_fid, copies, facilityid
FROM (
    SELECT coalesce(COLUMNS(* EXCLUDE ogc_fid), ''),
        min(ogc_fid) AS first_fid, max(ogc_fid) AS last_fid, count(*) AS copies
    FROM raw_reservations
    GROUP BY ALL
)
WHERE copies > 1
