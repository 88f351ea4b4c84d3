-- Each stay with the earlier stays of its patient that are still running.
SELECT later.allocation_id, later.patient_id, later.ward_id, later.admit_date, count(*) AS running_stays,
       count(*) FILTER (earlier.discharge_date IS NULL) AS running_open_stays
FROM bed_allocation later JOIN bed_allocation earlier USING (patient_id)
WHERE (earlier.admit_date, earlier.allocation_id) < (later.admit_date, later.allocation_id)
  AND coalesce(earlier.discharge_date > later.admit_date, true)
GROUP BY ALL
