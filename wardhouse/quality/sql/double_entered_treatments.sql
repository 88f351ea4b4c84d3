-- Prescriptions equal to one with a lower id.
SELECT treatment_id,
       min(treatment_id) OVER (PARTITION BY visit_id, medicine_id, dosage_mg, duration_days) AS original_treatment_id,
       visit_id, medicine_id, (dosage_mg * unit_cost)::DECIMAL(28, 4) AS excess_cost
FROM treatment LEFT JOIN medicine USING (medicine_id)
QUALIFY treatment_id > original_treatment_id
