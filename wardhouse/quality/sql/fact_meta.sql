-- The latest fact's day and the number of facts.
-- uses: data_quality
SELECT last_fact_date, fact_rows FROM data_quality
