-- Resources per period and category, with subtotals.
-- uses: described_facts
SELECT year_num, quarter, month_num, category, sum(total_cases)::BIGINT AS total_cases,
       sum(readmitted_cases)::BIGINT AS readmitted_cases, coalesce(sum(total_bed_days), 0)::BIGINT AS total_bed_days,
       sum(spend)::DECIMAL(28, 2) AS total_treatment_spend
FROM (SELECT *, quarter(visit_date)::INT AS quarter FROM described_facts)
GROUP BY ROLLUP (year_num, quarter, month_num), ROLLUP (category)
HAVING count(*) > 0
