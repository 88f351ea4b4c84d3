-- The verdict on each distinct diagnosis entry.
SELECT * EXCLUDE (fault),
       coalesce(fault, if(entry_id = min(entry_id) OVER (PARTITION BY visit_id, disease_code, fault),
                          'accepted', 'duplicate')) AS verdict
FROM (
    SELECT DISTINCT *,
           CASE WHEN visit_id IS NULL OR disease_code IS NULL OR severity IS NULL THEN 'required'
                WHEN severity NOT IN ('Mild', 'Moderate', 'Severe') THEN 'domain'
                WHEN length(disease_code) > 10 THEN 'length'
                WHEN visit_id NOT IN (SELECT visit_id FROM visit)
                  OR disease_code NOT IN (SELECT disease_code FROM disease) THEN 'reference' END AS fault
    FROM diagnosis
)
