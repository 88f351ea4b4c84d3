-- Values off their list or below their bound.
-- uses: delivered_cells
SELECT DISTINCT table_name, row_key, column_name, value AS bad_value
FROM delivered_cells
WHERE NOT CASE table_name || '.' || column_name
    WHEN 'patient.gender' THEN value IN ('M', 'F', 'O')
    WHEN 'disease.severity_tier' THEN value IN ('Low', 'Moderate', 'High', 'Critical')
    WHEN 'visit.visit_type' THEN value IN ('OPD', 'IPD', 'Emergency')
    WHEN 'diagnosis.severity' THEN value IN ('Mild', 'Moderate', 'Severe')
    WHEN 'outcome.status' THEN value IN ('Recovered', 'Improved', 'Readmitted', 'Deceased')
    WHEN 'doctor.experience_years' THEN TRY_CAST(value AS DOUBLE) >= 0
    WHEN 'medicine.unit_cost' THEN TRY_CAST(value AS DOUBLE) >= 0
    WHEN 'ward.capacity' THEN TRY_CAST(value AS DOUBLE) > 0
    WHEN 'treatment.duration_days' THEN TRY_CAST(value AS DOUBLE) > 0
END
