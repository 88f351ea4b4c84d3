-- Each distinct change with the length it gives its stay and the length before it.
SELECT change_id, allocation_id, patient_id, ward_id, (discharge_date - admit_date)::INT AS days_stayed,
       printf('Patient %d has stayed %d days in ward %d. Review required.', patient_id, days_stayed, ward_id)
           AS alert_message,
       changed_at AS created_at,
       lag(days_stayed) OVER (PARTITION BY allocation_id ORDER BY changed_at NULLS FIRST, change_id) AS days_before
FROM (SELECT * FROM stay_change UNION BY NAME SELECT * FROM bed_allocation)
QUALIFY change_id IS NOT NULL
