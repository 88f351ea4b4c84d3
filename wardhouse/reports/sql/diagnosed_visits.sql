-- Each visit with each of its distinct known diseases.
SELECT DISTINCT visit.*, disease.* FROM visit JOIN diagnosis USING (visit_id) JOIN disease USING (disease_code)
