"""Jobs on the operational tables: validated loads, stay changes, alerts and admissions."""
