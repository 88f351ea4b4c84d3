-- The rows in each panel of the unfiltered dashboard.
-- uses: filter_options, dashboard_top_lists, target_breaches, data_quality, long_stay_alerts
WITH newest AS (SELECT ward_id FROM long_stay_alerts ORDER BY allocation_id DESC LIMIT 10)
SELECT 'filter_options' AS panel, count(*) AS row_count FROM filter_options
UNION ALL VALUES ('overview', 1), ('kpis', 4), ('quality', 1)
UNION ALL SELECT 'trend', count(*) FROM monthly_trend
UNION ALL SELECT 'diseases', count(*) FROM disease_burden
UNION ALL SELECT 'doctors', count(*) FROM doctor_leaderboard
UNION ALL SELECT 'wards', count(*) FROM ward_pressure
UNION ALL SELECT 'top_lists', count(*) FROM dashboard_top_lists
UNION ALL SELECT 'breaches', count(*) FROM target_breaches
UNION ALL SELECT 'warnings', count(*) FROM data_quality WHERE staleness_days > 30
UNION ALL SELECT 'directory', count(*) FROM newest
UNION ALL SELECT 'risk', 3 * (count(DISTINCT ward_id) + 1) FROM newest
