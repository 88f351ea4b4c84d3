-- Open stays older than 14 days on 2024-02-01.
SELECT allocation_id, patient_id, ward_id, admit_date, (DATE '2024-02-01' - admit_date)::INT AS days_so_far,
       EXISTS (FROM bed_allocation WHERE patient_id = stay.patient_id AND admit_date > stay.admit_date)
           AS admitted_again
FROM bed_allocation stay WHERE discharge_date IS NULL AND days_so_far > 14
