-- Text of more code points than its column allows.
-- uses: delivered_cells
SELECT DISTINCT table_name, row_key, column_name, length(value)::INT AS actual_length, max_length
FROM delivered_cells
JOIN (
    VALUES ('age_group', 20), ('gender', 1), ('blood_group', 5), ('city', 50), ('specialization', 80),
           ('department', 60), ('disease_code', 10), ('disease_name', 100), ('category', 60), ('severity_tier', 20),
           ('medicine_name', 100), ('medicine_type', 50), ('ward_name', 60), ('ward_type', 40), ('visit_type', 20),
           ('severity', 20), ('status', 20)
) limits(column_name, max_length) USING (column_name)
WHERE length(value) > max_length AND table_name <> 'admission_request'
