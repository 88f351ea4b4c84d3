-- Each ward's stays of known patients, their days and alerts, and the beds they hold.
SELECT ward_id, capacity, count(allocation_id) AS stored_stays,
       count(allocation_id) FILTER (discharge_date IS NULL) AS open_stays,
       coalesce(sum(discharge_date - admit_date), 0)::BIGINT AS bed_days,
       count(*) FILTER (discharge_date - admit_date > 14) AS alerts,
       greatest(capacity - open_stays, 0) AS free_beds, open_stays >= capacity AS is_full
FROM ward LEFT JOIN (FROM bed_allocation SEMI JOIN patient USING (patient_id)) USING (ward_id)
GROUP BY ward_id, capacity
