-- Each visit of 2022 and 2023 with each known disease entered for it.
SELECT visit_id, patient_id, disease_code, category, year(visit_date)::INT AS year_num,
       quarter(visit_date)::INT AS quarter, month(visit_date)::INT AS month_num
FROM visit JOIN diagnosis USING (visit_id) JOIN disease USING (disease_code)
WHERE year(visit_date) IN (2022, 2023)
