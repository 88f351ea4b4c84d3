-- Distinct visits and patients per period and disease category, with subtotals.
-- uses: visit_diseases
SELECT year_num, quarter, month_num, category, count(DISTINCT visit_id) AS visits, count(DISTINCT patient_id) AS patients
FROM visit_diseases
GROUP BY ROLLUP (year_num, quarter, month_num), ROLLUP (category)
HAVING count(*) > 0
