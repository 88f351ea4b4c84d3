-- The five largest rises of a medicine's spend in each month.
WITH spending AS (
    SELECT date_trunc('month', visit_date) AS first_day, medicine_id, medicine_name,
           sum(dosage_mg * unit_cost)::DECIMAL(28, 4) AS spend
    FROM treatment JOIN visit USING (visit_id) JOIN medicine USING (medicine_id) GROUP BY ALL
), compared AS (
    SELECT first_day, medicine_id, medicine_name, coalesce(now.spend, 0) AS spend,
           coalesce(was.spend, 0) AS previous_spend, (coalesce(now.spend, 0) - previous_spend)::DECIMAL(28, 4) AS increase
    FROM spending now
    FULL JOIN (SELECT * REPLACE (first_day + INTERVAL 1 MONTH AS first_day) FROM spending) was
        USING (first_day, medicine_id, medicine_name)
)
SELECT strftime(first_day, '%Y-%m') AS month_label,
       (row_number() OVER (PARTITION BY first_day ORDER BY increase DESC, medicine_id))::INT AS position,
       * EXCLUDE (first_day)
FROM compared
WHERE increase > 0 AND month_label BETWEEN '2022-02' AND '2023-12'
QUALIFY position <= 5
