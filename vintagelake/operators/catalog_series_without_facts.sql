-- Catalog series never loaded.
SELECT id AS series_id, min(category) AS category FROM series_catalog
WHERE id NOT IN (SELECT series_id FROM fact_observations WHERE series_id IS NOT NULL) GROUP BY id
