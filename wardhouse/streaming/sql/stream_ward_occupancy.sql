-- Occupancy once every stay change is merged.
-- uses: merge_stay_changes
WITH bed_allocation AS (SELECT * FROM merge_stay_changes)
SELECT * EXCLUDE (ward_name) FROM {ward_occupancy}
