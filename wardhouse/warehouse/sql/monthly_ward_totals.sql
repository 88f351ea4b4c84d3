-- Cases and bed-days per month and ward.
-- uses: described_facts
SELECT month_label, ward_id, sum(total_cases)::BIGINT AS cases, coalesce(sum(total_bed_days), 0)::BIGINT AS bed_days
FROM described_facts GROUP BY ALL
