-- The most alerted ward's alerts that mention 'stayed 1'.
-- uses: append_alert_log
SELECT alert_id, 'PX-' || repeat('0', 4 - length(patient_id::VARCHAR)) || patient_id AS patient_label,
       alert_message AS condition, days_stayed, ward_id
FROM append_alert_log
WHERE ward_id = (SELECT ward_id FROM append_alert_log GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
  AND contains(lower(patient_label || ' ' || alert_message), 'stayed 1')
