-- The dimension after merging the next run's metadata.
WITH
-- include: chosen_responses
, starts AS (
  SELECT a.run_id, coalesce(any_value(p.started_at), min(a.fetched_at)) AS started_at, any_value(p.status) AS status
  FROM api_responses a LEFT JOIN pipeline_runs p USING (run_id) GROUP BY a.run_id),
next_run AS (SELECT run_id, started_at FROM starts WHERE status IS NULL ORDER BY started_at, run_id LIMIT 1),
crashed_run AS (
  SELECT run_id, started_at FROM starts WHERE status IN ('running', 'failed') ORDER BY started_at, run_id LIMIT 1),
cats AS (SELECT id AS series_id, min(category) AS category FROM series_catalog GROUP BY id),
batch_meta AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY series_id ORDER BY last_updated DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM (SELECT run_id, js ->> '$.seriess[0].id' AS series_id, js ->> '$.seriess[0].title' AS title,
                 js ->> '$.seriess[0].units' AS units, js ->> '$.seriess[0].frequency' AS frequency,
                 js ->> '$.seriess[0].seasonal_adjustment' AS seasonal_adjustment,
                 js ->> '$.seriess[0].notes' AS notes, fetched_at AS last_updated
          FROM classified WHERE kind = 'series' AND reason IS NULL
            AND run_id = (SELECT run_id FROM next_run)) m) WHERE rn = 1),
batch AS (SELECT b.*, c.category FROM batch_meta b LEFT JOIN cats c USING (series_id))
SELECT coalesce(b.series_id, d.series_id) AS series_id,
       CASE WHEN b.series_id IS NOT NULL THEN b.title ELSE d.title END AS title,
       CASE WHEN b.series_id IS NOT NULL THEN b.units ELSE d.units END AS units,
       CASE WHEN b.series_id IS NOT NULL THEN b.frequency ELSE d.frequency END AS frequency,
       CASE WHEN b.series_id IS NOT NULL THEN b.seasonal_adjustment ELSE d.seasonal_adjustment END AS seasonal_adjustment,
       CASE WHEN b.series_id IS NOT NULL THEN coalesce(b.category, d.category) ELSE d.category END AS category,
       CASE WHEN b.series_id IS NOT NULL THEN b.notes ELSE d.notes END AS notes,
       CASE WHEN b.series_id IS NOT NULL THEN b.last_updated ELSE d.last_updated END AS last_updated
FROM dim_series d FULL OUTER JOIN batch b ON b.series_id = d.series_id
