-- Where the cases and groups of a load went.
-- uses: case_groups
SELECT coalesce(sum(total_cases), 0)::BIGINT AS extracted,
       count(*) AS aggregated,
       count(*) - count(reason) AS loaded,
       count(reason) AS skipped,
       coalesce(sum(total_cases) FILTER (reason IS NULL), 0)::BIGINT AS loaded_cases,
       coalesce(sum(total_cases) FILTER (reason IS NOT NULL), 0)::BIGINT AS skipped_cases
FROM case_groups
