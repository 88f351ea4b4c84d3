-- Each ward with the lowest ward that it reaches through links.
-- uses: transfer_links
WITH RECURSIVE reach(ward_id, other) AS (
    SELECT ward_id, ward_id FROM ward
    UNION
    SELECT ward_id, dst FROM reach
    JOIN (SELECT src, dst FROM transfer_links UNION ALL SELECT dst, src FROM transfer_links) ON src = other
)
SELECT reach.ward_id, min(other) AS network_id, count(*) AS network_wards, sum(capacity)::BIGINT AS network_capacity
FROM reach JOIN ward ON ward.ward_id = other GROUP BY ALL
