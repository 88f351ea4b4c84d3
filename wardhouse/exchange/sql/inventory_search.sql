-- The sizes of the tables that mention a ward.
-- uses: table_sizes
SELECT *, count(*) OVER same_database AS database_tables, (sum(row_count) OVER same_database)::BIGINT AS database_rows,
       (sum(row_count) OVER ())::BIGINT AS total_rows
FROM table_sizes
WHERE table_name IN ('ward', 'bed_allocation', 'alert_log', 'dim_ward', 'fact_treatment')
WINDOW same_database AS (PARTITION BY database_name)
