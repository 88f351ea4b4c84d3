-- The members that occur in the cube.
-- uses: analytics_cube
SELECT 'disease' AS dimension, disease_code AS value, disease_code || ' - ' || disease_name AS label FROM analytics_cube
UNION
SELECT 'doctor', doctor_id::VARCHAR, 'Dr ' || doctor_id || ' - ' || specialization FROM analytics_cube
UNION
SELECT 'ward', ward_id::VARCHAR, if(ward_name = '', 'Ward ' || ward_id, ward_name)
FROM analytics_cube WHERE ward_id IS NOT NULL
