-- Outcome rates of the disease names with at least 25 cases.
-- uses: described_facts
SELECT *,
       round(readmitted_cases * 100000 // total_cases * 0.001, 2)::DECIMAL(18, 2) AS readmission_rate_pct,
       round(recovered_cases * 100000 // total_cases * 0.001, 2)::DECIMAL(18, 2) AS recovery_rate_pct
FROM (
    SELECT disease_name, sum(total_cases)::BIGINT AS total_cases, sum(readmitted_cases)::BIGINT AS readmitted_cases,
           sum(recovered_cases)::BIGINT AS recovered_cases
    FROM described_facts GROUP BY ALL
)
WHERE total_cases >= 25
