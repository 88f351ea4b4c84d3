-- Each visit's medicine cost.
SELECT visit_id,
       count(unit_cost) AS priced_treatments,
       count(treatment_id) - count(unit_cost) AS unpriced_treatments,
       sum(dosage_mg * unit_cost)::DECIMAL(28, 4) AS treatment_cost,
       coalesce(abs(round(treatment_cost, 2)) > 99999999.99, false) AS out_of_range
FROM visit LEFT JOIN treatment USING (visit_id) LEFT JOIN medicine USING (medicine_id)
GROUP BY visit_id
