-- The findings of the five checks in the ten operational tables, counted.
-- uses: check_required_values, check_value_domains, check_text_lengths, check_foreign_keys, check_unique_keys
SELECT *, count(*) AS violations
FROM (
    SELECT table_name, 'required' AS rule, column_name FROM check_required_values
    UNION ALL SELECT table_name, 'domain', column_name FROM check_value_domains
    UNION ALL SELECT table_name, 'length', column_name FROM check_text_lengths
    UNION ALL SELECT table_name, 'reference', column_name FROM check_foreign_keys
    UNION ALL SELECT table_name, 'duplicate', key_name FROM check_unique_keys
)
WHERE table_name NOT IN ('stay_change', 'admission_request')
GROUP BY ALL
