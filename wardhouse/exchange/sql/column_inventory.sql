-- The columns of the ten operational tables with their declared rules.
SELECT table_name, column_name, ordinal_position AS position, replace(replace(lower(data_type), 'varchar', 'string'),
       'integer', 'int') AS column_type,
       column_name IN ('blood_group', 'city', 'department', 'medicine_type', 'discharge_date') AS is_nullable,
       CASE WHEN table_name = 'diagnosis' THEN if(column_name IN ('visit_id', 'disease_code'), 'PRI', '')
            WHEN ordinal_position = 1 THEN 'PRI'
            WHEN NOT ends_with(column_name, '_id') THEN ''
            WHEN table_name = 'outcome' THEN 'UNI'
            ELSE 'MUL' END AS column_key,
       (count(*) OVER (PARTITION BY table_name))::INT AS column_count
FROM information_schema.columns
WHERE table_name IN ('patient', 'doctor', 'disease', 'medicine', 'ward', 'visit', 'diagnosis', 'treatment',
                     'bed_allocation', 'outcome')
