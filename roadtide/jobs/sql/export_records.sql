SELECT file_name, line_no, f[1] AS parentlocation, f[2] AS park, f[3] AS sitetype, f[4] AS usetype,
    f[5] AS inventorytype, f[6] AS facilityid, f[7] AS facilityzip, f[8] AS facilitystate,
    f[9] AS facilitylongitude, f[10] AS facilitylatitude, f[11] AS customerzip,
    f[12] AS customerstate, f[13] AS customercountry, f[14] AS startdate, f[15] AS enddate,
    f[16] AS orderdate, f[17] AS nights, f[18] AS numberofpeople
FROM (
    SELECT *, list_transform(regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS f
    FROM export_lines
    WHERE line_kind = 'record'
)
