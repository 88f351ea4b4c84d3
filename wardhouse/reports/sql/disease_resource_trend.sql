-- Monthly resources per disease name, with the mean spend of its last three months that have facts.
-- uses: described_facts
SELECT *, round((sum(total_treatment_spend) OVER recent * 1000)::HUGEINT // count(*) OVER recent * 0.001, 2)
              ::DECIMAL(28, 2) AS spend_3m_moving_avg
FROM (
    SELECT year_num, month_num, disease_name, sum(total_cases)::BIGINT AS total_cases,
           coalesce(sum(total_bed_days), 0)::BIGINT AS total_bed_days,
           sum(spend)::DECIMAL(28, 2) AS total_treatment_spend
    FROM described_facts GROUP BY ALL
)
WINDOW recent AS (PARTITION BY disease_name ORDER BY year_num, month_num ROWS 2 PRECEDING)
