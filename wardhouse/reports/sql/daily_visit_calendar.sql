-- Every day of the calendar with its visits.
SELECT strftime(full_date, '%Y%m%d')::INT AS date_id, full_date, dayname(full_date) AS day_of_week,
       day(full_date)::INT AS day_num, month(full_date)::INT AS month_num, monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year_num, count(visit_id) AS visits,
       count(*) FILTER (visit_type IN ('IPD', 'Emergency')) AS inpatient_visits, count(DISTINCT patient_id) AS patients
FROM (SELECT DATE '2022-01-01' + range::INT AS full_date FROM range(730))
LEFT JOIN visit ON visit_date = full_date
GROUP BY full_date
