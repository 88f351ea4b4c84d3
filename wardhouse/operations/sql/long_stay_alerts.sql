-- The stays longer than 14 days.
SELECT allocation_id, patient_id, ward_id, (discharge_date - admit_date)::INT AS days_stayed,
       printf('Patient %d has stayed %d days in ward %d. Review required.', patient_id, days_stayed, ward_id)
           AS alert_message
FROM bed_allocation WHERE days_stayed > 14
