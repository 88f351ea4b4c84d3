-- Every row of the twelve tables with its position, its first value as text and all its values as text.
SELECT 'patient' AS table_name, row_number() OVER (ORDER BY patient_id) AS row_number,
       ['patient_id', 'age_group', 'gender', 'blood_group', 'city'] AS names,
       [patient_id::VARCHAR, age_group, gender, blood_group, city] AS cells
FROM patient
UNION ALL
SELECT 'doctor', row_number() OVER (ORDER BY doctor_id),
       ['doctor_id', 'specialization', 'experience_years', 'department'],
       [doctor_id::VARCHAR, specialization, experience_years::VARCHAR, department]
FROM doctor
UNION ALL
SELECT 'disease', row_number() OVER (ORDER BY disease_code),
       ['disease_code', 'disease_name', 'category', 'severity_tier'],
       [disease_code, disease_name, category, severity_tier]
FROM disease
UNION ALL
SELECT 'medicine', row_number() OVER (ORDER BY medicine_id),
       ['medicine_id', 'medicine_name', 'medicine_type', 'unit_cost'],
       [medicine_id::VARCHAR, medicine_name, medicine_type, unit_cost::VARCHAR]
FROM medicine
UNION ALL
SELECT 'ward', row_number() OVER (ORDER BY ward_id),
       ['ward_id', 'ward_name', 'ward_type', 'capacity'],
       [ward_id::VARCHAR, ward_name, ward_type, capacity::VARCHAR]
FROM ward
UNION ALL
SELECT 'visit', row_number() OVER (ORDER BY visit_id),
       ['visit_id', 'patient_id', 'doctor_id', 'visit_date', 'visit_type'],
       [visit_id::VARCHAR, patient_id::VARCHAR, doctor_id::VARCHAR, visit_date::VARCHAR, visit_type]
FROM visit
UNION ALL
SELECT 'diagnosis', row_number() OVER (ORDER BY entry_id),
       ['entry_id', 'visit_id', 'disease_code', 'severity'],
       [entry_id::VARCHAR, visit_id::VARCHAR, disease_code, severity]
FROM diagnosis
UNION ALL
SELECT 'treatment', row_number() OVER (ORDER BY treatment_id),
       ['treatment_id', 'visit_id', 'medicine_id', 'dosage_mg', 'duration_days'],
       [treatment_id::VARCHAR, visit_id::VARCHAR, medicine_id::VARCHAR, dosage_mg::VARCHAR, duration_days::VARCHAR]
FROM treatment
UNION ALL
SELECT 'bed_allocation', row_number() OVER (ORDER BY allocation_id),
       ['allocation_id', 'patient_id', 'ward_id', 'admit_date', 'discharge_date'],
       [allocation_id::VARCHAR, patient_id::VARCHAR, ward_id::VARCHAR, admit_date::VARCHAR, discharge_date::VARCHAR]
FROM bed_allocation
UNION ALL
SELECT 'outcome', row_number() OVER (ORDER BY outcome_id),
       ['outcome_id', 'visit_id', 'status', 'outcome_date'],
       [outcome_id::VARCHAR, visit_id::VARCHAR, status, outcome_date::VARCHAR]
FROM outcome
UNION ALL
SELECT 'stay_change', row_number() OVER (ORDER BY change_id),
       ['change_id', 'changed_at', 'change_type', 'allocation_id', 'patient_id', 'ward_id', 'admit_date',
        'discharge_date'],
       [change_id::VARCHAR, changed_at::VARCHAR, change_type, allocation_id::VARCHAR, patient_id::VARCHAR,
        ward_id::VARCHAR, admit_date::VARCHAR, discharge_date::VARCHAR]
FROM stay_change
UNION ALL
SELECT 'admission_request', row_number() OVER (ORDER BY request_id),
       ['request_id', 'requested_at', 'patient_id', 'doctor_id', 'ward_id', 'visit_type'],
       [request_id::VARCHAR, requested_at::VARCHAR, patient_id::VARCHAR, doctor_id::VARCHAR, ward_id::VARCHAR,
        visit_type]
FROM admission_request
