-- Each measure against the largest value of its narrow type.
-- uses: load_fact_treatment
SELECT 'total_cases' AS column_name, 'int' AS column_type, max(total_cases)::DECIMAL(28, 2) AS largest_value,
       count(*) FILTER (total_cases > 2147483647) AS overflowing_facts
FROM load_fact_treatment
UNION ALL
SELECT 'recovered_cases', 'int', max(recovered_cases), count(*) FILTER (recovered_cases > 2147483647)
FROM load_fact_treatment
UNION ALL
SELECT 'readmitted_cases', 'int', max(readmitted_cases), count(*) FILTER (readmitted_cases > 2147483647)
FROM load_fact_treatment
UNION ALL
SELECT 'avg_recovery_days', 'decimal(6,2)', max(abs(avg_recovery_days)),
       count(*) FILTER (abs(avg_recovery_days) > 9999.99)
FROM load_fact_treatment
UNION ALL
SELECT 'avg_treatment_cost', 'decimal(10,2)', max(abs(avg_treatment_cost)),
       count(*) FILTER (abs(avg_treatment_cost) > 99999999.99)
FROM load_fact_treatment
UNION ALL
SELECT 'total_bed_days', 'int', max(abs(total_bed_days)),
       count(*) FILTER (total_bed_days NOT BETWEEN -2147483648 AND 2147483647)
FROM load_fact_treatment
