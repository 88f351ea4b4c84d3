-- Visits and stays equal to one with a lower id.
SELECT * FROM (
    SELECT 'visit' AS table_name, visit_id AS row_id,
           min(visit_id) OVER (PARTITION BY patient_id, doctor_id, visit_date, visit_type) AS original_id, patient_id
    FROM visit
    UNION ALL
    SELECT 'bed_allocation', allocation_id,
           min(allocation_id) OVER (PARTITION BY patient_id, ward_id, admit_date, discharge_date), patient_id
    FROM bed_allocation
)
WHERE row_id > original_id
