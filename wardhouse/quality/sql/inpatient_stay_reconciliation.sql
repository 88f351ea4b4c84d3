-- The patients and days with unequal numbers of inpatient visits and admissions.
SELECT patient_id, day, coalesce(visits, 0) AS inpatient_visits, coalesce(stays, 0) AS admissions,
       if(inpatient_visits > admissions, 'visit_without_stay', 'stay_without_visit') AS issue
FROM (
    SELECT patient_id, visit_date AS day, count(*) AS visits
    FROM visit WHERE visit_type IN ('IPD', 'Emergency') GROUP BY ALL
)
FULL JOIN (SELECT patient_id, admit_date AS day, count(*) AS stays FROM bed_allocation GROUP BY ALL)
    USING (patient_id, day)
WHERE inpatient_visits <> admissions
