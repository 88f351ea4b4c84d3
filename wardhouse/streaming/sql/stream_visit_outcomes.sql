-- Each month's visits and their outcomes.
SELECT strftime(visit_date, '%Y-%m') AS month_label, count(*) AS visits, count(outcome_id) AS with_outcome,
       count(*) FILTER (outcome_date - visit_date BETWEEN 0 AND 30) AS timely,
       count(*) FILTER (status = 'Recovered') AS recovered, count(*) FILTER (status = 'Readmitted') AS readmitted
FROM visit LEFT JOIN outcome USING (visit_id) GROUP BY ALL
