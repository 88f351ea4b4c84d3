-- The sizes of the 17 tables when everything is built from accepted rows.
-- uses: row_verdicts
WITH accepted AS (
    SELECT table_name, TRY_CAST(row_key AS BIGINT) AS id FROM row_verdicts WHERE verdict = 'accepted'
), stays AS (
    SELECT * FROM bed_allocation SEMI JOIN accepted ON table_name = 'bed_allocation' AND id = allocation_id
), sizes AS (
    SELECT table_name, (SELECT count(*) FROM accepted WHERE accepted.table_name = names.table_name) AS row_count
    FROM unnest(['patient', 'doctor', 'disease', 'medicine', 'ward', 'visit', 'diagnosis', 'treatment',
                 'bed_allocation', 'outcome']) names(table_name)
)
SELECT 'oltp' AS database_name, * FROM sizes
UNION ALL SELECT 'oltp', 'alert_log', count(*) FROM stays WHERE discharge_date - admit_date > 14
UNION ALL SELECT 'dw', 'dim_' || table_name, row_count FROM sizes WHERE table_name IN ('disease', 'doctor', 'ward')
UNION ALL VALUES ('dw', 'dim_date', 730), ('dw', 'dim_outcome', 4)
UNION ALL
SELECT 'dw', 'fact_treatment', count(DISTINCT (visit_date, disease_code, doctor_id, ward_id))
FROM diagnosis SEMI JOIN accepted ON table_name = 'diagnosis' AND id = entry_id
JOIN visit USING (visit_id)
LEFT JOIN stays ON stays.patient_id = visit.patient_id AND admit_date <= visit_date
WHERE year(visit_date) IN (2022, 2023)
