-- The first eight rows of four lists.
-- uses: ward_pressure, disease_burden, doctor_leaderboard
SELECT list_name, position::INT AS position, member, value
FROM (
    SELECT 'wards' AS list_name,
           row_number() OVER (ORDER BY bed_days_per_capacity DESC, ward_id NULLS FIRST) AS position,
           ward_id::VARCHAR AS member, bed_days_per_capacity AS value
    FROM ward_pressure
    UNION ALL
    SELECT 'diseases', row_number() OVER (ORDER BY total_cases DESC, disease_code), disease_code, total_cases
    FROM disease_burden
    UNION ALL
    SELECT 'doctors', row_number() OVER (ORDER BY recovery_rate_pct DESC, doctor_id), doctor_id::VARCHAR,
           recovery_rate_pct
    FROM doctor_leaderboard
    UNION ALL
    SELECT 'readmission', row_number() OVER (ORDER BY total_cases DESC, disease_code), disease_code,
           readmission_rate_pct
    FROM disease_burden
)
WHERE position <= 8
