-- Every visit with its known diseases, their worst severity, its outcome and its cost.
-- uses: visit_cost
SELECT visit.*, coalesce(diseases, 0)::INT AS diseases, disease_codes, worst_severity, status AS outcome_status,
       treatment_cost
FROM visit JOIN visit_cost USING (visit_id) LEFT JOIN outcome USING (visit_id)
LEFT JOIN (
    SELECT visit_id, count(DISTINCT disease_code) AS diseases,
           string_agg(DISTINCT disease_code, ' ' ORDER BY disease_code) AS disease_codes,
           arg_max(severity, list_position(['Mild', 'Moderate', 'Severe'], severity)) AS worst_severity
    FROM diagnosis SEMI JOIN disease USING (disease_code) GROUP BY visit_id
) USING (visit_id)
