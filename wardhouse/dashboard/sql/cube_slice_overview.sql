-- Totals of six slices of the cube.
-- uses: analytics_cube
WITH flagged AS (
    SELECT *,
           disease_code = (SELECT disease_code FROM analytics_cube GROUP BY 1 ORDER BY sum(total_cases) DESC, 1 LIMIT 1)
               AS of_disease,
           doctor_id = (SELECT doctor_id FROM analytics_cube GROUP BY 1 ORDER BY sum(total_cases) DESC, 1 LIMIT 1)
               AS of_doctor,
           ward_id = (SELECT ward_id FROM analytics_cube WHERE ward_id IS NOT NULL
                      GROUP BY 1 ORDER BY sum(total_cases) DESC, 1 LIMIT 1) AS of_ward
    FROM analytics_cube
), sliced AS (
    SELECT 'all' AS slice, * FROM flagged
    UNION ALL SELECT 'disease', * FROM flagged WHERE of_disease
    UNION ALL SELECT 'doctor', * FROM flagged WHERE of_doctor
    UNION ALL SELECT 'ward', * FROM flagged WHERE of_ward
    UNION ALL SELECT 'combined', * FROM flagged WHERE of_disease AND of_doctor AND of_ward
    UNION ALL SELECT 'no_ward', * FROM flagged WHERE ward_id IS NULL
), wards AS (
    SELECT slice, sum(total_cases) AS cases, sum(recovered_cases) AS recovered, sum(readmitted_cases) AS readmitted,
           sum(avg_cost * total_cases) AS spend, sum(total_bed_days) / greatest(capacity, 1) > 20 AS overloaded
    FROM sliced GROUP BY slice, ward_id, capacity
)
SELECT slice, coalesce(sum(cases), 0)::BIGINT AS total_cases, coalesce(sum(recovered), 0)::BIGINT AS recovered_cases,
       coalesce(sum(readmitted), 0)::BIGINT AS readmitted_cases,
       coalesce(100 * sum(recovered) / sum(cases), 0) AS recovery_rate_pct,
       coalesce(100 * sum(readmitted) / sum(cases), 0) AS readmission_rate_pct,
       coalesce(sum(spend)::DOUBLE / sum(cases), 0) AS avg_treatment_cost,
       count(*) FILTER (overloaded) AS overloaded_wards
FROM (SELECT unnest(['all', 'disease', 'doctor', 'ward', 'combined', 'no_ward']) AS slice) LEFT JOIN wards USING (slice)
GROUP BY slice
