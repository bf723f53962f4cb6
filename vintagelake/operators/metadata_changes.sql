-- Attributes the next run's metadata would change.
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
SELECT series_id, changed_columns FROM (
  SELECT b.series_id, list_filter([
      CASE WHEN coalesce(b.category, d.category) IS DISTINCT FROM d.category THEN 'category' END,
      CASE WHEN b.frequency IS DISTINCT FROM d.frequency THEN 'frequency' END,
      CASE WHEN b.notes IS DISTINCT FROM d.notes THEN 'notes' END,
      CASE WHEN b.seasonal_adjustment IS DISTINCT FROM d.seasonal_adjustment THEN 'seasonal_adjustment' END,
      CASE WHEN b.title IS DISTINCT FROM d.title THEN 'title' END,
      CASE WHEN b.units IS DISTINCT FROM d.units THEN 'units' END], lambda x: x IS NOT NULL) AS changed_columns
  FROM batch b JOIN dim_series d ON b.series_id = d.series_id)
WHERE len(changed_columns) > 0
