-- The 17 tables with their stored columns, their layout and their rows.
-- uses: rebuild_all
SELECT database_name, table_name, column_count,
       if(table_name = 'fact_treatment', 'month_id, day_folder', '') AS partitioned_by,
       if(table_name IN ('visit', 'diagnosis', 'treatment', 'outcome'), 'visit_id', '') AS bucketed_by, row_count
FROM rebuild_all JOIN (
    VALUES ('patient', 5), ('doctor', 4), ('disease', 4), ('medicine', 4), ('ward', 4), ('visit', 5), ('diagnosis', 4),
           ('treatment', 5), ('bed_allocation', 8), ('outcome', 4), ('alert_log', 8), ('dim_date', 8),
           ('dim_disease', 5), ('dim_doctor', 5), ('dim_ward', 5), ('dim_outcome', 2), ('fact_treatment', 18)
) widths(table_name, column_count) USING (table_name)
