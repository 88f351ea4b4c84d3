-- The members of the five dimensions after a first load.
SELECT 'dim_disease' AS dimension, disease_code AS natural_key,
       row_number() OVER (ORDER BY disease_code) AS surrogate_key,
       disease_name AS label, category, severity_tier AS band, NULL::INT AS capacity
FROM disease
UNION ALL
SELECT 'dim_doctor', doctor_id::VARCHAR, row_number() OVER (ORDER BY doctor_id), specialization, department,
       CASE WHEN experience_years > 10 THEN '11+ yrs' WHEN experience_years > 5 THEN '6-10 yrs' ELSE '0-5 yrs' END, NULL
FROM doctor
UNION ALL
SELECT 'dim_ward', ward_id::VARCHAR, row_number() OVER (ORDER BY ward_id), ward_name, ward_type, NULL, capacity
FROM ward
UNION ALL
SELECT 'dim_date', day::DATE::VARCHAR, strftime(day, '%Y%m%d')::BIGINT, dayname(day), monthname(day), NULL, NULL
FROM generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY) days(day)
UNION ALL
SELECT 'dim_outcome', status, place, status, NULL, NULL, NULL
FROM (VALUES (1, 'Recovered'), (2, 'Improved'), (3, 'Readmitted'), (4, 'Deceased')) statuses(place, status)
