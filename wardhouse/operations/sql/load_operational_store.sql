-- Rows per table and verdict.
-- uses: row_verdicts
SELECT table_name, verdict, count(*) AS row_count FROM row_verdicts GROUP BY ALL
