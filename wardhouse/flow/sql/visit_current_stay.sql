-- Each visit with the last of its patient's stays begun by then.
SELECT visit_id, count(allocation_id) OVER (PARTITION BY visit_id) AS prior_stays, allocation_id, ward_id,
       allocation_id IS NOT NULL AND coalesce(discharge_date >= visit_date, true) AS in_bed
FROM visit LEFT JOIN bed_allocation stay ON stay.patient_id = visit.patient_id AND admit_date <= visit_date
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY admit_date DESC, allocation_id DESC) = 1
