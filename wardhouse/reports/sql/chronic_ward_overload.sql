-- Runs of three or more consecutive months in the two highest bands.
-- uses: ward_utilization
WITH strained AS (
    SELECT *, make_date(year_num, month_num, 1) AS first_day,
           lag(first_day) OVER (PARTITION BY ward_id ORDER BY first_day)
               IS DISTINCT FROM first_day - INTERVAL 1 MONTH AS opens
    FROM ward_utilization WHERE utilization_band IN ('High Utilization', 'Critical Over-Utilization')
)
SELECT ward_id, strftime(min(first_day), '%Y-%m') AS first_month, strftime(max(first_day), '%Y-%m') AS last_month,
       count(*)::INT AS months,
       (count(*) FILTER (utilization_band = 'Critical Over-Utilization'))::INT AS critical_months,
       max(utilization_pct) AS peak_utilization_pct
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY ward_id ORDER BY first_day) AS run FROM strained)
GROUP BY ward_id, run
HAVING count(*) >= 3
