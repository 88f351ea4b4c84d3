-- Cases per day, code, doctor and ward, with the reason if the load skips the group.
-- A ratio is cut off at the third place in integers and then rounded, which is exact.
-- uses: extract_cases
SELECT visit_date, disease_code, doctor_id, ward_id,
       count(*) AS total_cases,
       count(*) FILTER (outcome_status = 'Recovered') AS recovered_cases,
       count(*) FILTER (outcome_status = 'Readmitted') AS readmitted_cases,
       round(sum(days_stayed) * 1000 // nullif(count(days_stayed), 0) * 0.001, 2)::DECIMAL(18, 2) AS avg_recovery_days,
       round(trunc(sum(treatment_cost) * 1000)::HUGEINT // nullif(count(treatment_cost), 0) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_treatment_cost,
       sum(days_stayed)::BIGINT AS total_bed_days,
       CASE WHEN disease_code NOT IN (SELECT disease_code FROM disease) THEN 'unknown_disease'
            WHEN doctor_id NOT IN (SELECT doctor_id FROM doctor) THEN 'unknown_doctor'
            WHEN year(visit_date) NOT IN (2022, 2023) THEN 'outside_calendar' END AS reason
FROM extract_cases
GROUP BY visit_date, disease_code, doctor_id, ward_id
