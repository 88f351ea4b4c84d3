-- Visits per status, and those whose patient began a stay, other than by transfer, 1 to 30 days after the outcome.
WITH new_stays AS (
    SELECT * FROM bed_allocation stay
    ANTI JOIN bed_allocation earlier ON earlier.patient_id = stay.patient_id
        AND earlier.admit_date < stay.admit_date AND earlier.discharge_date = stay.admit_date
)
SELECT status, count(DISTINCT visit_id) AS visits,
       count(DISTINCT visit_id) FILTER (admit_date - outcome_date BETWEEN 1 AND 30) AS admitted_later,
       100 * admitted_later / visits AS admitted_later_pct
FROM visit JOIN outcome USING (visit_id) LEFT JOIN new_stays USING (patient_id)
GROUP BY status
