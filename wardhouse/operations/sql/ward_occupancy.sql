-- Open stays against capacity.
SELECT ward.ward_id, ward_name, capacity, count(allocation_id) AS open_stays,
       greatest(capacity - open_stays, 0) AS free_beds, open_stays >= capacity AS is_full
FROM ward LEFT JOIN bed_allocation stay ON stay.ward_id = ward.ward_id AND discharge_date IS NULL
GROUP BY ward.ward_id, ward_name, capacity
