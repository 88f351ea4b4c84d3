-- Facts per month, disease, doctor and ward, with the plain mean of their mean costs.
-- uses: described_facts
SELECT month_label, disease_code, disease_name, doctor_id, specialization, ward_id, ward_name, capacity,
       sum(total_cases)::BIGINT AS total_cases, sum(recovered_cases)::BIGINT AS recovered_cases,
       sum(readmitted_cases)::BIGINT AS readmitted_cases,
       round((sum(avg_treatment_cost) * 1000)::HUGEINT // nullif(count(avg_treatment_cost), 0) * 0.001, 2)
           ::DECIMAL(18, 2) AS avg_cost,
       sum(total_bed_days)::BIGINT AS total_bed_days
FROM described_facts GROUP BY ALL
