-- The facts' cases per month beside the diagnoses and visits behind them.
-- uses: described_facts, diagnosed_visits
SELECT *, total_cases / diagnoses AS inflation
FROM (SELECT year_num, month_num, sum(total_cases)::BIGINT AS total_cases FROM described_facts GROUP BY ALL)
JOIN (
    SELECT year(visit_date) AS year_num, month(visit_date) AS month_num, count(*) AS diagnoses,
           count(DISTINCT visit_id) AS visits
    FROM diagnosed_visits JOIN doctor USING (doctor_id) GROUP BY ALL
) USING (year_num, month_num)
