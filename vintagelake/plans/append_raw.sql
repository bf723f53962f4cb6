-- Raw rows the next run appends.
WITH
-- include: chosen_responses
, starts AS (
  SELECT a.run_id, coalesce(any_value(p.started_at), min(a.fetched_at)) AS started_at, any_value(p.status) AS status
  FROM api_responses a LEFT JOIN pipeline_runs p USING (run_id) GROUP BY a.run_id),
next_run AS (SELECT run_id, started_at FROM starts WHERE status IS NULL ORDER BY started_at, run_id LIMIT 1),
crashed_run AS (
  SELECT run_id, started_at FROM starts WHERE status IN ('running', 'failed') ORDER BY started_at, run_id LIMIT 1),
watermarks AS (SELECT series_id, max(observation_date) AS watermark FROM fact_observations GROUP BY series_id),
cats AS (SELECT id AS series_id, min(category) AS category FROM series_catalog GROUP BY id),
sliced AS (
  SELECT o.* FROM chosen_observations o LEFT JOIN watermarks w USING (series_id)
  WHERE o.run_id = (SELECT run_id FROM next_run) AND o.series_id IN (SELECT series_id FROM cats)
    AND (w.watermark IS NULL OR o.observation_date >= w.watermark)),
batch AS (
  SELECT series_id, observation_date, max(v) AS value FROM (
    SELECT series_id, observation_date, (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) + 0.0 AS v FROM sliced) WHERE v IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT v) = 1)
SELECT series_id, observation_date, value, CAST((SELECT started_at FROM next_run) AS TIMESTAMP) AS vintage_date, run_id FROM sliced
