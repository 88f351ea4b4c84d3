-- Rows, nulls and distinct values per column of the ten operational tables.
-- uses: column_inventory, delivered_cells
SELECT table_name, column_name, count(row_number) AS row_count, count(row_number) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM column_inventory LEFT JOIN delivered_cells USING (table_name, column_name)
GROUP BY ALL
