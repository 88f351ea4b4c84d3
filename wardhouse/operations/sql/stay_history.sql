-- Each stay's first state and every state that differs from the one before, with the time that it held.
WITH states AS (
    SELECT *, (patient_id, ward_id, admit_date, discharge_date) AS state
    FROM (SELECT * FROM stay_change UNION BY NAME SELECT * FROM bed_allocation)
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY allocation_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT allocation_id, (row_number() OVER in_time)::INT AS version, patient_id, ward_id, admit_date, discharge_date,
       (discharge_date - admit_date)::INT AS days_stayed, change_id, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY allocation_id ORDER BY changed_at NULLS FIRST, change_id)
