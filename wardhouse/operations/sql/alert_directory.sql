-- The changes that take a stay over 3 days, labelled and tiered.
-- uses: stay_versions
SELECT change_id, 'PX-' || repeat('0', 4 - length(patient_id::VARCHAR)) || patient_id AS patient_label,
       alert_message AS condition, days_stayed AS days,
       CASE WHEN days_stayed >= 10 THEN 'Critical' WHEN days_stayed >= 7 THEN 'High Risk' ELSE 'Stable' END AS risk,
       created_at::DATE AS alert_date, ward_id
FROM stay_versions WHERE days_stayed > 3 AND coalesce(days_before, 0) <= 3
