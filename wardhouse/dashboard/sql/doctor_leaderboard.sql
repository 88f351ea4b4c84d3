-- The cube by doctor.
-- uses: analytics_cube
SELECT doctor_id, specialization, sum(total_cases)::BIGINT AS total_cases,
       sum(recovered_cases)::BIGINT AS recovered_cases,
       100 * sum(recovered_cases) / sum(total_cases) AS recovery_rate_pct
FROM analytics_cube GROUP BY ALL
