-- The numbers that the patient sketches estimate.
-- uses: diagnosed_visits
SELECT strftime(visit_date, '%Y-%m') AS month_label, category, count(DISTINCT patient_id) AS patients
FROM diagnosed_visits WHERE year(visit_date) IN (2022, 2023)
GROUP BY CUBE (month_label, category)
