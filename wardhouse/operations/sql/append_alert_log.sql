-- The alerts of stays and then of changes, numbered.
-- uses: long_stay_alerts, long_stay_crossings
SELECT row_number() OVER (ORDER BY batch, created_at, change_id, allocation_id) AS alert_id,
       patient_id, ward_id, days_stayed, alert_message, created_at
FROM (
    SELECT 1 AS batch, *, TIMESTAMP '2024-02-01 00:00:00' AS created_at FROM long_stay_alerts
    UNION ALL BY NAME SELECT 2 AS batch, * FROM long_stay_crossings
)
