-- The facts of a calendar from 2021-12-01 to 2024-12-31, with three columns of their days.
-- uses: case_groups
SELECT strftime(visit_date, '%Y%m%d')::INT AS date_id, disease_code, doctor_id, ward.ward_id,
       dayname(visit_date) AS day_of_week, quarter(visit_date)::INT AS quarter, year(visit_date)::INT AS year_num,
       total_cases, recovered_cases, readmitted_cases, avg_recovery_days, avg_treatment_cost, total_bed_days
FROM case_groups LEFT JOIN ward ON ward.ward_id = case_groups.ward_id
WHERE coalesce(reason, 'outside_calendar') = 'outside_calendar' AND visit_date BETWEEN '2021-12-01' AND '2024-12-31'
