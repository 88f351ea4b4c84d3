-- Requests decided per ward in time order; admissions take the next visit ids in that order.
-- uses: screened_requests
SELECT request_id, ward_id,
       CASE WHEN admitted THEN 'admitted' WHEN valid THEN 'ward_full' ELSE 'invalid' END AS decision,
       if(admitted, requested_at::DATE, NULL) AS admit_date,
       if(admitted, row_number() OVER (PARTITION BY admitted ORDER BY requested_at, request_id), NULL)
           + (SELECT greatest(max(visit_id), 0) FROM visit) AS visit_id
FROM (
    SELECT *, valid AND row_number() OVER queue <= free_beds AS admitted
    FROM screened_requests WINDOW queue AS (PARTITION BY ward_id, valid ORDER BY requested_at, request_id)
)
