-- Dimension rows from every valid metadata response.
WITH
-- include: chosen_responses
SELECT run_id, js ->> '$.seriess[0].id' AS series_id, js ->> '$.seriess[0].title' AS title,
       js ->> '$.seriess[0].units' AS units, js ->> '$.seriess[0].frequency' AS frequency,
       js ->> '$.seriess[0].seasonal_adjustment' AS seasonal_adjustment, CAST(NULL AS VARCHAR) AS category,
       js ->> '$.seriess[0].notes' AS notes, fetched_at AS last_updated
FROM classified WHERE kind = 'series' AND reason IS NULL
