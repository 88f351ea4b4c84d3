-- The lengths whose percentiles are estimated, per ward type and quarter.
SELECT ward_type, year(admit_date) AS year_num, quarter(admit_date) AS quarter,
       list(discharge_date - admit_date) AS lengths
FROM bed_allocation JOIN ward USING (ward_id)
WHERE year_num IN (2022, 2023) AND discharge_date >= admit_date
GROUP BY ALL
