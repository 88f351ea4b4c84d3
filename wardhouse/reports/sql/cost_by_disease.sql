-- Each disease's equal shares of the cost of its visits.
-- uses: diagnosed_visits, visit_cost
SELECT disease_code, disease_name, count(share) AS visits, coalesce(sum(share), 0) AS allocated_cost,
       avg(share) AS cost_per_visit
FROM disease LEFT JOIN (
    SELECT disease_code, coalesce(treatment_cost, 0)::DOUBLE / count(*) OVER (PARTITION BY visit_id) AS share
    FROM diagnosed_visits JOIN visit_cost USING (visit_id) WHERE year(visit_date) IN (2022, 2023)
) USING (disease_code)
GROUP BY ALL
