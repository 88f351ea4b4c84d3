-- The facts as a reporting tool finds them through their keys.
-- uses: described_facts
SELECT visit_date AS full_date, disease_code, disease_name, doctor_id, specialization, ward_id, ward_name, total_cases,
       recovered_cases, readmitted_cases, avg_recovery_days, avg_treatment_cost, total_bed_days
FROM described_facts
