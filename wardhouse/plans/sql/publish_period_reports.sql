-- The headlines of the five reports over the visits of one period.
WITH in_period AS (SELECT * FROM visit WHERE visit_date BETWEEN DATE '2023-02-15' AND DATE '2023-11-14')
SELECT report, position::INT AS position, month_label, subject, value::DECIMAL(28, 2) AS value
FROM (
    WITH visit AS (SELECT * FROM in_period)
    SELECT 'disease_resource_trend' AS report,
           row_number() OVER (ORDER BY total_treatment_spend DESC, year_num, month_num, disease_name) AS position,
           printf('%d-%02d', year_num, month_num) AS month_label, disease_name AS subject,
           total_treatment_spend AS value
    FROM {disease_resource_trend}
    UNION ALL
    SELECT 'ward_utilization', row_number() OVER (ORDER BY utilization_pct DESC, year_num, month_num, ward_id),
           printf('%d-%02d', year_num, month_num), ward_id::VARCHAR, utilization_pct
    FROM {ward_utilization} WHERE utilization_pct IS NOT NULL
    UNION ALL
    SELECT 'doctor_ranking', row_number() OVER (ORDER BY performance_rank, doctor_id),
           NULL, doctor_id::VARCHAR, recovery_rate_pct
    FROM {doctor_ranking}
    UNION ALL
    SELECT 'readmission_by_disease',
           row_number() OVER (ORDER BY readmission_rate_pct DESC, total_cases DESC, disease_name),
           NULL, disease_name, readmission_rate_pct
    FROM {readmission_by_disease}
    UNION ALL
    SELECT 'cost_trend', row_number() OVER (ORDER BY year_num DESC, month_num DESC),
           printf('%d-%02d', year_num, month_num), NULL, avg_treatment_cost
    FROM {cost_trend}
)
WHERE position <= if(report = 'cost_trend', 6, 5)
