-- The cube's bed-days per bed by ward.
-- uses: analytics_cube
SELECT *, bed_days / greatest(capacity, 1) AS bed_days_per_capacity, bed_days_per_capacity > 20 AS overloaded
FROM (
    SELECT ward_id, coalesce(nullif(ward_name, ''), 'Unassigned') AS ward_name, coalesce(capacity, 0) AS capacity,
           coalesce(sum(total_bed_days), 0)::BIGINT AS bed_days
    FROM analytics_cube GROUP BY ALL
)
