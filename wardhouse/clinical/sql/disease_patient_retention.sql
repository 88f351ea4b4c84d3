-- Each disease's patients of 2022 and of 2023, and how the two groups overlap.
-- uses: visit_diseases
SELECT disease_code, count(*) FILTER (early) AS earlier_patients, count(*) FILTER (late) AS later_patients,
       count(*) FILTER (early AND late) AS returned, count(*) FILTER (NOT late) AS not_returned,
       count(*) FILTER (NOT early) AS new_patients,
       round(returned * 100000 // nullif(earlier_patients, 0) * 0.001, 2)::DECIMAL(18, 2) AS returned_pct
FROM (
    SELECT disease_code, patient_id, bool_or(year_num = 2022) AS early, bool_or(year_num = 2023) AS late
    FROM visit_diseases GROUP BY ALL
)
GROUP BY disease_code
