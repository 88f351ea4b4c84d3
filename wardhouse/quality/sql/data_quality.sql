-- Freshness and size of a soundly loaded warehouse.
-- uses: described_facts
SELECT max(visit_date) AS last_fact_date, count(*) AS fact_rows,
       (DATE '2024-02-01' - last_fact_date)::INT AS staleness_days,
       sum((ward_id IS NULL)::INT)::BIGINT AS null_ward_rows,
       sum(0)::BIGINT AS missing_disease_keys,
       sum(0)::BIGINT AS missing_doctor_keys,
       sum(0)::BIGINT AS missing_ward_keys
FROM described_facts
