-- The pairs of wards with transfers of at least two patients.
SELECT least(source.ward_id, target.ward_id) AS src, greatest(source.ward_id, target.ward_id) AS dst
FROM bed_allocation source
JOIN bed_allocation target ON target.patient_id = source.patient_id AND target.admit_date = source.discharge_date
WHERE src <> dst AND src IN (SELECT ward_id FROM ward) AND dst IN (SELECT ward_id FROM ward)
GROUP BY ALL
HAVING count(DISTINCT source.patient_id) >= 2
