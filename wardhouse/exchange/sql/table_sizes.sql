-- The rows in each of the 17 tables when the delivered ones are taken as they are.
-- uses: delivered_rows, long_stay_alerts, described_facts
SELECT 'oltp' AS database_name, table_name, count(row_number) AS row_count
FROM unnest(['patient', 'doctor', 'disease', 'medicine', 'ward', 'visit', 'diagnosis', 'treatment', 'bed_allocation',
             'outcome']) names(table_name)
LEFT JOIN delivered_rows USING (table_name)
GROUP BY ALL
UNION ALL SELECT 'oltp', 'alert_log', count(*) FROM long_stay_alerts
UNION ALL VALUES ('dw', 'dim_date', 730), ('dw', 'dim_outcome', 4)
UNION ALL SELECT 'dw', 'dim_disease', count(*) FROM disease
UNION ALL SELECT 'dw', 'dim_doctor', count(*) FROM doctor
UNION ALL SELECT 'dw', 'dim_ward', count(*) FROM ward
UNION ALL SELECT 'dw', 'fact_treatment', count(*) FROM described_facts
