-- The loaded facts with every column of their day, disease, doctor and ward.
-- uses: case_groups
SELECT case_groups.* EXCLUDE (ward_id), disease.* EXCLUDE (disease_code), doctor.* EXCLUDE (doctor_id), ward.*,
       year(visit_date)::INT AS year_num, month(visit_date)::INT AS month_num,
       strftime(visit_date, '%Y-%m') AS month_label,
       coalesce(avg_treatment_cost, 0) * total_cases AS spend
FROM case_groups JOIN disease USING (disease_code) JOIN doctor USING (doctor_id)
LEFT JOIN ward ON ward.ward_id = case_groups.ward_id
WHERE reason IS NULL
