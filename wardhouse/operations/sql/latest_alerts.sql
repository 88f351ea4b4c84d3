-- The ten newest logged alerts.
-- uses: append_alert_log
SELECT * FROM append_alert_log ORDER BY created_at DESC, alert_id DESC LIMIT 10
