-- Outcomes of visits per category, age group and gender.
-- uses: diagnosed_visits
SELECT category, age_group, gender, count(*) AS visits, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (status = 'Recovered') AS recovered, count(*) FILTER (status = 'Readmitted') AS readmitted,
       count(*) FILTER (status = 'Deceased') AS deceased, 100 * readmitted / visits AS readmission_rate_pct
FROM (SELECT DISTINCT visit_id, patient_id, category FROM diagnosed_visits WHERE year(visit_date) IN (2022, 2023))
JOIN patient USING (patient_id) LEFT JOIN outcome USING (visit_id)
GROUP BY category, age_group, gender
