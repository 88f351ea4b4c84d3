-- The accepted rows of each operational table, with the range of their numeric ids and of their first date column.
-- uses: row_verdicts
WITH dates(table_name, row_key, day) AS (
    SELECT 'visit', visit_id::VARCHAR, visit_date FROM visit
    UNION ALL SELECT 'bed_allocation', allocation_id::VARCHAR, admit_date FROM bed_allocation
    UNION ALL SELECT 'outcome', outcome_id::VARCHAR, outcome_date FROM outcome
), accepted AS (
    SELECT *, if(table_name <> 'disease', TRY_CAST(row_key AS BIGINT), NULL) AS id
    FROM row_verdicts LEFT JOIN dates USING (table_name, row_key) WHERE verdict = 'accepted'
)
SELECT table_name, count(verdict) AS row_count, min(id) AS first_id, max(id) AS last_id,
       min(day) AS first_date, max(day) AS last_date
FROM unnest(['patient', 'doctor', 'disease', 'medicine', 'ward', 'visit', 'diagnosis', 'treatment',
             'bed_allocation', 'outcome']) names(table_name)
LEFT JOIN accepted USING (table_name)
GROUP BY table_name
