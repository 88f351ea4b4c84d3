-- Each distinct request counted into the seven weeks that hold it.
SELECT ward_id, window_start, count(*) AS requests, count(*) FILTER (visit_type = 'Emergency') AS emergency_requests
FROM (
    SELECT *, requested_at::DATE - unnest(range(7))::INT AS window_start
    FROM (SELECT DISTINCT * FROM admission_request WHERE ward_id IS NOT NULL)
)
GROUP BY ALL
