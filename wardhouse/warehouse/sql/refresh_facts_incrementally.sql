-- The facts of a full load once the stay changes are merged.
-- uses: merge_stay_changes
WITH bed_allocation AS (SELECT * EXCLUDE (days_stayed) FROM merge_stay_changes)
SELECT * FROM {load_fact_treatment}
