-- The facts under their natural keys.
-- uses: described_facts
SELECT strftime(visit_date, '%Y%m%d')::INT AS date_id, disease_code, doctor_id, ward_id, total_cases,
       recovered_cases, readmitted_cases, avg_recovery_days, avg_treatment_cost, total_bed_days
FROM described_facts
