SELECT false AS is_new, facilityid, startdate, stay_days, people FROM stays
UNION ALL
SELECT true, facilityid, startdate, greatest(enddate - startdate, 1), coalesce(numberofpeople, 1)
FROM judged_records
WHERE outcome = 'added' AND startdate IS NOT NULL AND facilityid != ''
