-- The facts under their natural keys, with what describes their disease, doctor and ward.
-- uses: described_facts
SELECT strftime(visit_date, '%Y%m%d')::INT AS date_id, disease_code, doctor_id, ward_id, disease_name, specialization,
       CASE WHEN experience_years > 10 THEN '11+ yrs' WHEN experience_years > 5 THEN '6-10 yrs' ELSE '0-5 yrs' END
           AS experience_band,
       ward_name, capacity, total_cases, recovered_cases, readmitted_cases, avg_recovery_days, avg_treatment_cost,
       total_bed_days
FROM described_facts
