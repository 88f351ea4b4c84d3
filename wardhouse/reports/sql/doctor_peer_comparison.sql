-- Recoveries against those that the peer rate of each fact would give.
-- uses: described_facts
SELECT doctor_id, specialization, sum(total_cases)::BIGINT AS total_cases,
       sum(recovered_cases)::BIGINT AS recovered_cases, sum(total_cases * peer_rate) AS expected_recovered,
       sum(recovered_cases) / nullif(expected_recovered, 0) AS recovery_ratio
FROM (
    SELECT *, sum(recovered_cases) OVER peers / sum(total_cases) OVER peers AS peer_rate
    FROM described_facts WINDOW peers AS (PARTITION BY specialization, disease_code)
)
GROUP BY doctor_id, specialization
HAVING sum(total_cases) >= 30
