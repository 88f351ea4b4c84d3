-- Every value of the twelve tables as text.
-- uses: delivered_rows
SELECT table_name, row_number, cells[1] AS row_key, unnest(names) AS column_name, unnest(cells) AS value
FROM delivered_rows
