-- Ids and codes that are not the first value of any row of their parent table.
-- uses: delivered_cells
SELECT DISTINCT child.table_name, child.row_key, child.column_name, parent_table, child.value AS missing_value
FROM delivered_cells child
JOIN (
    VALUES ('patient_id', 'patient'), ('doctor_id', 'doctor'), ('visit_id', 'visit'), ('disease_code', 'disease'),
           ('medicine_id', 'medicine'), ('ward_id', 'ward')
) parents(column_name, parent_table) USING (column_name)
ANTI JOIN delivered_rows parent ON parent.table_name = parent_table AND parent.cells[1] = child.value
WHERE child.value IS NOT NULL AND child.table_name NOT IN ('stay_change', 'admission_request')
