-- The cube by disease code.
-- uses: analytics_cube
SELECT disease_code, disease_name, sum(total_cases)::BIGINT AS total_cases,
       sum(readmitted_cases)::BIGINT AS readmitted_cases,
       100 * sum(readmitted_cases) / sum(total_cases) AS readmission_rate_pct
FROM analytics_cube GROUP BY ALL
