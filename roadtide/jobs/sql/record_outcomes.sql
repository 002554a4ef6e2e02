SELECT file_name, line_no, outcome, if(outcome = 'rejected', reason, NULL) AS reason,
    if(outcome = 'added', facilityid, NULL) AS facilityid,
    if(outcome = 'added', customerzip, NULL) AS customerzip,
    if(outcome = 'added', startdate, NULL) AS startdate,
    if(outcome = 'added', enddate, NULL) AS enddate,
    if(outcome = 'added', numberofpeople, NULL) AS numberofpeople
FROM judged_records
