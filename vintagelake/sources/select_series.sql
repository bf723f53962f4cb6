-- Distinct catalog ids with their smallest non-NULL category.
SELECT id AS series_id, min(category) AS category FROM series_catalog GROUP BY id
