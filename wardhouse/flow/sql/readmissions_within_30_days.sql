-- Each completed stay with the first of its patient's stays begun after it.
SELECT stay.allocation_id, stay.patient_id, stay.discharge_date, later.allocation_id AS next_allocation_id,
       (later.admit_date - stay.discharge_date)::INT AS gap_days, coalesce(gap_days <= 30, false) AS readmitted
FROM bed_allocation stay
LEFT JOIN bed_allocation later ON later.patient_id = stay.patient_id AND later.admit_date > stay.discharge_date
WHERE stay.discharge_date >= stay.admit_date
QUALIFY row_number() OVER (PARTITION BY stay.allocation_id ORDER BY later.admit_date, later.allocation_id) = 1
