-- Doctors with at least 30 cases, ranked by their rounded outcome rates.
-- uses: described_facts
SELECT * EXCLUDE (spend),
       round(recovered_cases * 100000 // total_cases * 0.001, 2)::DECIMAL(18, 2) AS recovery_rate_pct,
       round(readmitted_cases * 100000 // total_cases * 0.001, 2)::DECIMAL(18, 2) AS readmission_rate_pct,
       round((spend * 1000)::HUGEINT // total_cases * 0.001, 2)::DECIMAL(18, 2) AS weighted_avg_treatment_cost,
       rank() OVER (ORDER BY recovery_rate_pct DESC, readmission_rate_pct, total_cases DESC) AS performance_rank
FROM (
    SELECT doctor_id, specialization, department, sum(total_cases)::BIGINT AS total_cases,
           sum(recovered_cases)::BIGINT AS recovered_cases, sum(readmitted_cases)::BIGINT AS readmitted_cases,
           sum(spend) AS spend
    FROM described_facts GROUP BY ALL
)
WHERE total_cases >= 30
