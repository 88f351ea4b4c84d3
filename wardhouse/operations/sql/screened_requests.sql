-- Each distinct request with its ward's free beds and whether it is valid.
-- uses: ward_occupancy
SELECT DISTINCT admission_request.*, free_beds,
       coalesce(patient_id IN (SELECT patient_id FROM patient) AND doctor_id IN (SELECT doctor_id FROM doctor)
                AND free_beds IS NOT NULL AND visit_type IN ('OPD', 'IPD', 'Emergency'), false) AS valid
FROM admission_request LEFT JOIN ward_occupancy USING (ward_id)
