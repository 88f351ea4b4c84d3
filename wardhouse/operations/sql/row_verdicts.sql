-- The verdict on every distinct row of the ten tables, with refusals cascading from parents to children.
-- uses: check_required_values, check_value_domains, check_text_lengths
WITH faults AS (
    SELECT table_name, row_key, arg_min(verdict, precedence) AS fault
    FROM (
        SELECT table_name, row_key, 'required' AS verdict, 1 AS precedence FROM check_required_values
        UNION ALL SELECT table_name, row_key, 'domain', 2 FROM check_value_domains
        UNION ALL SELECT table_name, row_key, 'length', 3 FROM check_text_lengths
    )
    GROUP BY ALL
), offered(wave, table_name, row_key, parents) AS (
    SELECT 1, 'patient', patient_id::VARCHAR, []::VARCHAR[] FROM patient
    UNION SELECT 1, 'doctor', doctor_id::VARCHAR, [] FROM doctor
    UNION SELECT 1, 'disease', disease_code, [] FROM disease
    UNION SELECT 1, 'medicine', medicine_id::VARCHAR, [] FROM medicine
    UNION SELECT 1, 'ward', ward_id::VARCHAR, [] FROM ward
    UNION SELECT 2, 'visit', visit_id::VARCHAR, ['patient' || patient_id, 'doctor' || doctor_id] FROM visit
    UNION SELECT 2, 'bed_allocation', allocation_id::VARCHAR, ['patient' || patient_id, 'ward' || ward_id]
    FROM bed_allocation
    UNION SELECT 3, 'diagnosis', entry_id::VARCHAR, ['visit' || visit_id, 'disease' || disease_code] FROM diagnosis
    UNION SELECT 3, 'treatment', treatment_id::VARCHAR, ['visit' || visit_id, 'medicine' || medicine_id] FROM treatment
    UNION SELECT 3, 'outcome', outcome_id::VARCHAR, ['visit' || visit_id] FROM outcome
), checked AS (
    SELECT *, table_name || row_key AS name FROM offered LEFT JOIN faults USING (table_name, row_key)
), masters AS (
    SELECT name FROM checked WHERE wave = 1 AND fault IS NULL
), accepted_parents AS (
    SELECT name FROM masters
    UNION ALL
    SELECT name FROM checked
    WHERE wave = 2 AND fault IS NULL AND parents[1] IN (FROM masters) AND parents[-1] IN (FROM masters)
), linked AS (
    SELECT *, coalesce(fault, if(wave = 1 OR parents[1] IN (FROM accepted_parents)
                                 AND parents[-1] IN (FROM accepted_parents), 'accepted', 'reference')) AS standing
    FROM checked
)
SELECT table_name, row_key,
       if(table_name IN ('diagnosis', 'outcome') AND standing = 'accepted' AND row_number() OVER same_parents > 1,
          'duplicate', standing) AS verdict
FROM linked
WINDOW same_parents AS (PARTITION BY table_name, parents, standing ORDER BY TRY_CAST(row_key AS BIGINT))
