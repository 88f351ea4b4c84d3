-- A visit with each of its disease codes and each stay of its patient begun by then.
-- uses: visit_cost
SELECT visit_id, disease_code, allocation_id, visit_date, doctor_id, status AS outcome_status,
       (discharge_date - admit_date)::INT AS days_stayed, ward_id, treatment_cost
FROM visit
JOIN (SELECT DISTINCT visit_id, disease_code FROM diagnosis WHERE disease_code IS NOT NULL) USING (visit_id)
JOIN visit_cost USING (visit_id)
LEFT JOIN outcome USING (visit_id)
LEFT JOIN bed_allocation stay ON stay.patient_id = visit.patient_id AND admit_date <= visit_date
