-- The months and diseases above a target.
-- uses: monthly_trend, disease_burden
SELECT * FROM (
    SELECT 'monthly_readmission_rate' AS measure, month_label AS subject, readmission_rate_pct AS value,
           12::DOUBLE AS target
    FROM monthly_trend
    UNION ALL SELECT 'monthly_avg_cost', month_label, avg_cost, 13000 FROM monthly_trend
    UNION ALL SELECT 'disease_readmission_rate', disease_code, readmission_rate_pct, 12 FROM disease_burden
)
WHERE value > target
