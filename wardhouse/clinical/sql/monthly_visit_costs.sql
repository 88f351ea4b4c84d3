-- The costs whose percentiles are estimated, per month.
-- uses: visit_cost
SELECT strftime(visit_date, '%Y-%m') AS month_label, list(treatment_cost) AS costs
FROM visit JOIN visit_cost USING (visit_id)
WHERE year(visit_date) IN (2022, 2023) AND priced_treatments > 0
GROUP BY ALL
