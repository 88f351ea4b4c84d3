-- The monthly ward figures that differ between full loads before and after the stay changes.
-- uses: merge_stay_changes, monthly_ward_totals
SELECT coalesce(was.month_label, now.month_label) AS month_label, coalesce(was.ward_id, now.ward_id) AS ward_id,
       coalesce(was.cases, 0) AS old_cases, coalesce(now.cases, 0) AS new_cases,
       coalesce(was.bed_days, 0) AS old_bed_days, coalesce(now.bed_days, 0) AS new_bed_days
FROM monthly_ward_totals was
FULL JOIN (
    WITH bed_allocation AS (SELECT * EXCLUDE (days_stayed) FROM merge_stay_changes)
    SELECT * FROM {monthly_ward_totals}
) now ON was.month_label = now.month_label AND was.ward_id IS NOT DISTINCT FROM now.ward_id
WHERE old_cases <> new_cases OR old_bed_days <> new_bed_days
