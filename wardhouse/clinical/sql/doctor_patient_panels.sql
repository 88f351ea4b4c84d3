-- Each doctor's patients by month and over twelve months, with every pair of a doctor and a patient spelled out.
WITH grid AS (
    SELECT doctor_id, unnest(generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS month
    FROM doctor
), seen AS (
    SELECT doctor_id, month, patient_id, count(*) FILTER (age = 0) AS own_visits,
           bool_or(age BETWEEN 0 AND 11) AS is_in, bool_or(age BETWEEN 1 AND 12) AS was_in
    FROM (SELECT *, date_diff('month', date_trunc('month', visit_date), month) AS age
          FROM grid LEFT JOIN visit USING (doctor_id))
    GROUP BY ALL
)
SELECT doctor_id, strftime(month, '%Y-%m') AS month_label, sum(own_visits)::BIGINT AS visits,
       count(*) FILTER (own_visits > 0) AS patients, count(*) FILTER (is_in) AS panel_patients,
       count(*) FILTER (is_in AND NOT was_in) AS joined, count(*) FILTER (was_in AND NOT is_in) AS lapsed
FROM seen GROUP BY ALL
