-- Pairs of diseases at one visit.
-- uses: diagnosed_visits
WITH counted AS (SELECT visit_id, disease_code, count(*) OVER (PARTITION BY disease_code) AS own FROM diagnosed_visits)
SELECT a.disease_code AS disease_a, b.disease_code AS disease_b, count(*) AS visits,
       count(*) FILTER (status = 'Readmitted') AS readmitted,
       count(*) * (SELECT count(DISTINCT visit_id) FROM counted) / (a.own * b.own) AS lift
FROM counted a JOIN counted b USING (visit_id) LEFT JOIN outcome USING (visit_id)
WHERE a.disease_code < b.disease_code
GROUP BY a.disease_code, b.disease_code, a.own, b.own
