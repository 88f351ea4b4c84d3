-- The cube by month.
-- uses: analytics_cube
SELECT month_label, sum(total_cases)::BIGINT AS total_cases, sum(recovered_cases)::BIGINT AS recovered_cases,
       sum(readmitted_cases)::BIGINT AS readmitted_cases,
       sum(coalesce(avg_cost, 0) * total_cases)::DOUBLE / sum(total_cases) AS avg_cost,
       100 * sum(recovered_cases) / sum(total_cases) AS recovery_rate_pct,
       100 * sum(readmitted_cases) / sum(total_cases) AS readmission_rate_pct
FROM analytics_cube GROUP BY ALL
