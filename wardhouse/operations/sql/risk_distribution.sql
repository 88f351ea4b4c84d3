-- Directory entries per ward and tier, and per tier overall.
-- uses: alert_directory
SELECT ward_id, unnest(['Critical', 'High Risk', 'Stable']) AS risk,
       unnest([count(*) FILTER (entry.risk = 'Critical'), count(*) FILTER (entry.risk = 'High Risk'),
               count(*) FILTER (entry.risk = 'Stable')]) AS alerts
FROM alert_directory entry GROUP BY ROLLUP (ward_id)
