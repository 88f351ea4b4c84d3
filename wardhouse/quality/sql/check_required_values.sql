-- Nulls outside the optional columns.
-- uses: delivered_cells
SELECT DISTINCT table_name, row_key, column_name
FROM delivered_cells
WHERE value IS NULL AND column_name NOT IN ('blood_group', 'city', 'department', 'medicine_type', 'discharge_date')
