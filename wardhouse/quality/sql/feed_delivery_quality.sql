-- Repeats and lateness of both timed feeds per day.
WITH entries AS (
    SELECT 'stay_change' AS feed, change_id AS arrival, changed_at AS moment, count(*) AS copies
    FROM stay_change GROUP BY ALL
    UNION ALL
    SELECT 'admission_request', request_id, requested_at, count(*) FROM admission_request GROUP BY ALL
)
SELECT feed, moment::DATE AS day, count(*) AS entries, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (newest > moment) AS late_entries, max(date_sub('second', moment, newest)) AS longest_lag_seconds
FROM (SELECT *, max(moment) OVER (PARTITION BY feed ORDER BY arrival) AS newest FROM entries)
GROUP BY ALL
