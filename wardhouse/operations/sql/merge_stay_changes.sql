-- Each stay as its latest change left it.
SELECT allocation_id, patient_id, ward_id, admit_date, discharge_date,
       (discharge_date - admit_date)::INT AS days_stayed, change_id AS last_change_id
FROM (SELECT * FROM stay_change UNION ALL BY NAME SELECT * FROM bed_allocation)
QUALIFY row_number() OVER (PARTITION BY allocation_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
