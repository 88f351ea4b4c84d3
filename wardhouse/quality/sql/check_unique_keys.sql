-- Key values that several rows hold.
-- uses: delivered_rows
SELECT table_name, key_name, key_value, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
FROM (
    SELECT *, names[1] AS key_name, cells[1] AS key_value FROM delivered_rows
    UNION ALL SELECT *, 'visit_id', cells[2] FROM delivered_rows WHERE table_name = 'outcome'
    UNION ALL SELECT *, 'visit_id,disease_code', cells[2] || ',' || cells[3]
    FROM delivered_rows WHERE table_name = 'diagnosis'
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
