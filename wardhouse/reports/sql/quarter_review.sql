-- Each disease in the second quarter of 2023 against that of 2022.
-- uses: described_facts
WITH totals AS (
    SELECT disease_code, disease_name, year_num, sum(total_cases)::BIGINT AS cases, sum(spend) AS spend,
           round(sum(readmitted_cases) * 100000 // sum(total_cases) * 0.001, 2)::DECIMAL(18, 2) AS rate
    FROM described_facts WHERE quarter(visit_date) = 2 GROUP BY ALL
)
SELECT disease_code, disease_name,
       coalesce(late.cases, 0) AS cases, coalesce(late.spend, 0)::DECIMAL(28, 2) AS spend,
       late.rate AS readmission_rate_pct,
       coalesce(early.cases, 0) AS earlier_cases, coalesce(early.spend, 0)::DECIMAL(28, 2) AS earlier_spend,
       early.rate AS earlier_readmission_rate_pct,
       round((coalesce(late.cases, 0) - early.cases) * 100000 // early.cases * 0.001, 2)::DECIMAL(18, 2)
           AS cases_change_pct
FROM (FROM totals WHERE year_num = 2023) late
FULL JOIN (FROM totals WHERE year_num = 2022) early USING (disease_code, disease_name)
