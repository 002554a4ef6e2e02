-- The rows of both exports with typed fields. Those of the first have no file name.
WITH texts AS (
    SELECT *, nullif(trim(COLUMNS('.*date|numberofpeople|facilityl.*'), ' '), '') AS "t_\0",
        trim(COLUMNS('.*date'), ' ') SIMILAR TO
            '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?' AS "t_\0_fits"
    FROM (SELECT * FROM raw_reservations UNION ALL BY NAME SELECT * FROM export_records)
), parsed AS (
    SELECT * REPLACE (
        CASE WHEN t_startdate_fits AND t_startdate >= '0001'
            THEN TRY_CAST(t_startdate[:10] AS DATE) END AS startdate,
        CASE WHEN t_enddate_fits AND t_enddate >= '0001'
            THEN TRY_CAST(t_enddate[:10] AS DATE) END AS enddate,
        CASE WHEN t_orderdate_fits AND t_orderdate >= '0001'
            THEN TRY_CAST(t_orderdate AS TIMESTAMP) END AS orderdate,
        CASE WHEN t_numberofpeople SIMILAR TO '[+-]?\d+'
            THEN TRY_CAST(t_numberofpeople AS INT) END AS numberofpeople,
        CASE WHEN t_facilitylongitude SIMILAR TO '[+-]?\d+(\.\d+)?'
            AND abs(TRY_CAST(t_facilitylongitude AS DOUBLE)) <= 180
            THEN t_facilitylongitude::DOUBLE END AS facilitylongitude,
        CASE WHEN t_facilitylatitude SIMILAR TO '[+-]?\d+(\.\d+)?'
            AND abs(TRY_CAST(t_facilitylatitude AS DOUBLE)) <= 90
            THEN t_facilitylatitude::DOUBLE END AS facilitylatitude)
    FROM texts
)
SELECT COLUMNS(lambda name: NOT starts_with(name, 't_')),
    nullif(concat_ws(',',
        if(startdate IS NULL AND t_startdate IS NOT NULL, 'startdate', NULL),
        if(enddate IS NULL AND t_enddate IS NOT NULL, 'enddate', NULL),
        if(orderdate IS NULL AND t_orderdate IS NOT NULL, 'orderdate', NULL),
        if(numberofpeople IS NULL AND t_numberofpeople IS NOT NULL, 'numberofpeople', NULL),
        if(facilitylongitude IS NULL AND t_facilitylongitude IS NOT NULL,
            'facilitylongitude', NULL),
        if(facilitylatitude IS NULL AND t_facilitylatitude IS NOT NULL, 'facilitylatitude', NULL)
    ), '') AS bad_fields
FROM parsed
