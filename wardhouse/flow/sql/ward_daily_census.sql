-- Each ward and day against every stay of the ward.
SELECT ward_id, day,
       count(*) FILTER (admit_date <= day AND coalesce(day < discharge_date, true)) AS occupied_beds,
       count(*) FILTER (admit_date = day) AS admissions, count(*) FILTER (discharge_date = day) AS discharges,
       if(capacity > 0, 100 * occupied_beds / capacity, NULL) AS occupancy_pct
FROM (SELECT ward_id, capacity, DATE '2022-01-01' + unnest(range(730))::INT AS day FROM ward)
LEFT JOIN bed_allocation USING (ward_id)
GROUP BY ward_id, capacity, day
