-- The groups that a load leaves out.
-- uses: case_groups
SELECT visit_date, disease_code, doctor_id, ward_id, total_cases, reason FROM case_groups WHERE reason IS NOT NULL
