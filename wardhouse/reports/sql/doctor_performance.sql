-- Each doctor's figures over all pairs of a visit and a stay of its patient.
SELECT doctor_id, specialization, experience_years,
       count(DISTINCT visit_id) AS total_visits,
       round(sum(days) * 100000 // nullif(count(days), 0) * 0.00001, 4)::DECIMAL(18, 4) AS avg_patient_stay,
       count(*) FILTER (status = 'Recovered') AS recovered_count,
       count(*) FILTER (status = 'Readmitted') AS readmission_count,
       round(recovered_count * 100000 // nullif(total_visits, 0) * 0.001, 2)::DECIMAL(18, 2) AS recovery_rate_pct
FROM doctor
LEFT JOIN visit USING (doctor_id)
LEFT JOIN outcome USING (visit_id)
LEFT JOIN (SELECT patient_id, discharge_date - admit_date AS days FROM bed_allocation) USING (patient_id)
GROUP BY doctor_id, specialization, experience_years
