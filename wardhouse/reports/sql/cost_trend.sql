-- Cost per case by month and its change from the row before.
-- uses: described_facts
WITH months AS (
    SELECT year_num, month_num,
           round((sum(spend) * 1000)::HUGEINT // sum(total_cases) * 0.001, 2)::DECIMAL(18, 2) AS avg_treatment_cost
    FROM described_facts GROUP BY ALL
), compared AS (
    SELECT *, (avg_treatment_cost::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
           lag(cents) OVER (ORDER BY year_num, month_num) AS previous
    FROM months
)
SELECT year_num, month_num, avg_treatment_cost,
       round((cents - previous) * 100000 // nullif(previous, 0) * 0.001, 2)::DECIMAL(18, 2) AS mom_change_pct
FROM compared
