-- The sum of a ward's largest daily facts against its bed-days of the month.
-- uses: described_facts
WITH days AS (
    SELECT year_num, month_num, ward_id, ward_name, ward_type, capacity, visit_date,
           max(coalesce(total_bed_days, 0)) AS peak
    FROM described_facts WHERE ward_id IS NOT NULL GROUP BY ALL
), months AS (
    SELECT * EXCLUDE (visit_date, peak), sum(peak)::BIGINT AS month_occupied_bed_days,
           sum(peak) * 100000 // nullif(any_value(capacity * day(last_day(visit_date))), 0) * 0.001 AS cut_off
    FROM days GROUP BY ALL
)
SELECT * EXCLUDE (cut_off), round(cut_off, 2)::DECIMAL(18, 2) AS utilization_pct,
       CASE WHEN cut_off >= 90 THEN 'Critical Over-Utilization' WHEN cut_off >= 75 THEN 'High Utilization'
            WHEN cut_off >= 50 THEN 'Moderate Utilization' ELSE 'Low Utilization' END AS utilization_band
FROM months
