-- How often consecutive visits of a patient went from one known doctor to another.
SELECT src, dst, count(*) AS weight
FROM (
    SELECT lag(doctor_id) OVER (PARTITION BY patient_id ORDER BY visit_date, visit_id) AS src, doctor_id AS dst
    FROM visit JOIN doctor USING (doctor_id)
)
WHERE src <> dst GROUP BY ALL
