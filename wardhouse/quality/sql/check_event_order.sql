-- Rows dated out of order.
SELECT table_name, row_id, patient_id, issue, days::INT AS days
FROM (
    SELECT 'bed_allocation' AS table_name, allocation_id AS row_id, patient_id, 'discharge_before_admission' AS issue,
           admit_date - discharge_date AS days
    FROM bed_allocation
    UNION ALL
    SELECT 'outcome', outcome_id, patient_id, 'outcome_before_visit', visit_date - outcome_date
    FROM outcome JOIN visit USING (visit_id)
    UNION ALL
    SELECT 'visit', visit_id, patient_id, 'visit_after_death',
           visit_date - min(outcome_date) FILTER (status = 'Deceased') OVER (PARTITION BY patient_id)
    FROM visit LEFT JOIN outcome USING (visit_id)
)
WHERE days > 0
