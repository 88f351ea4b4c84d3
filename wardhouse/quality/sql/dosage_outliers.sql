-- Dosages that are not positive or above five medians.
SELECT treatment_id, medicine_id, dosage_mg, median_dosage_mg, if(dosage_mg <= 0, 'not_positive', 'too_high') AS reason
FROM treatment
LEFT JOIN (
    SELECT medicine_id,
           ((dosages[(len(dosages) + 1) // 2] + dosages[len(dosages) // 2 + 1]) * 0.5)::DECIMAL(9, 3)
               AS median_dosage_mg
    FROM (SELECT medicine_id, list_sort(list(dosage_mg)) AS dosages FROM treatment WHERE dosage_mg > 0 GROUP BY 1)
) USING (medicine_id)
WHERE dosage_mg <= 0 OR dosage_mg > 5 * median_dosage_mg
