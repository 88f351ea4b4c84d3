-- Stays chained while no more than 30 days pass after the latest end so far.
WITH marked AS (
    SELECT *, greatest(admit_date, discharge_date) AS end_date,
           coalesce(admit_date - max(end_date) OVER earlier > 30, true) AS opens
    FROM bed_allocation
    WINDOW earlier AS (PARTITION BY patient_id ORDER BY admit_date, allocation_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY admit_date, allocation_id))::INT AS episode_number
    FROM marked
)
SELECT patient_id, episode_number, min(admit_date) AS start_date, max(end_date) AS end_date, count(*) AS stays,
       count(DISTINCT ward_id) AS wards, sum(end_date - admit_date)::BIGINT AS bed_days
FROM numbered GROUP BY ALL
