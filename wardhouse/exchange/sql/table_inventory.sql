-- Table sizes with their totals.
-- uses: table_sizes
SELECT database_name, table_name, count(*) AS table_count, sum(row_count)::BIGINT AS row_count
FROM table_sizes GROUP BY ROLLUP (database_name, table_name)
