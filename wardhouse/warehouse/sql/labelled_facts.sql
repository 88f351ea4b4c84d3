-- The facts as flat, readable rows.
-- uses: described_facts
SELECT visit_date AS full_date, dayname(visit_date) AS day_of_week, disease_name, category, doctor_id, specialization,
       CASE WHEN experience_years > 10 THEN '11+ yrs' WHEN experience_years > 5 THEN '6-10 yrs' ELSE '0-5 yrs' END
           AS experience_band,
       ward_name, ward_type, total_cases, recovered_cases, avg_treatment_cost
FROM described_facts
