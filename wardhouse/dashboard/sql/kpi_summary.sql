-- Four figures over the whole cube, and their change between its last two months.
-- uses: analytics_cube, monthly_trend
WITH whole AS (
    SELECT [sum(total_cases), 100 * sum(recovered_cases) / sum(total_cases),
            100 * sum(readmitted_cases) / sum(total_cases),
            sum(coalesce(avg_cost, 0) * total_cases)::DOUBLE / sum(total_cases)] AS figures
    FROM analytics_cube
), months AS (
    SELECT list([total_cases, recovery_rate_pct, readmission_rate_pct, avg_cost] ORDER BY month_label DESC) AS latest
    FROM monthly_trend
)
SELECT kpi, coalesce(figure, 0) AS value, 100 * (last - previous) / nullif(previous, 0) AS change_pct,
       CASE WHEN change_pct >= 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'flat' END AS direction
FROM (
    SELECT unnest(['Total Cases', 'Recovery Rate', 'Readmission Rate', 'Avg Cost']) AS kpi,
           unnest(figures) AS figure, unnest(latest[1]) AS last, unnest(latest[2]) AS previous
    FROM whole POSITIONAL JOIN months
)
