-- Decoded metadata with the catalog category.
WITH
-- include: chosen_responses
, cats AS (SELECT id AS series_id, min(category) AS category FROM series_catalog GROUP BY id)
SELECT m.run_id, m.series_id, m.title, m.units, m.frequency, m.seasonal_adjustment, c.category, m.notes, m.last_updated
FROM (SELECT run_id, js ->> '$.seriess[0].id' AS series_id, js ->> '$.seriess[0].title' AS title,
             js ->> '$.seriess[0].units' AS units, js ->> '$.seriess[0].frequency' AS frequency,
             js ->> '$.seriess[0].seasonal_adjustment' AS seasonal_adjustment,
             js ->> '$.seriess[0].notes' AS notes, fetched_at AS last_updated
      FROM classified WHERE kind = 'series' AND reason IS NULL) m
LEFT JOIN cats c USING (series_id)
