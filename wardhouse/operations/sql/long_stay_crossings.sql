-- The changes that take a stay over 14 days.
-- uses: stay_versions
SELECT * EXCLUDE (days_before) FROM stay_versions WHERE days_stayed > 14 AND coalesce(days_before, 0) <= 14
