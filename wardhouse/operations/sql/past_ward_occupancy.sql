-- Open stays against capacity once the changes up to noon on 2024-03-15 are applied.
WITH states AS (
    SELECT * FROM stay_change WHERE changed_at <= TIMESTAMP '2024-03-15 12:00:00'
    UNION BY NAME SELECT * FROM bed_allocation
), bed_allocation AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY allocation_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT * FROM {ward_occupancy}
