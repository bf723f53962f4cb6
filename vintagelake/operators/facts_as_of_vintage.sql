-- Facts replayed from the vintages up to 30 days before the newest.
WITH src AS (
  SELECT r.*, true AS status_ok FROM raw_observations r
  WHERE r.run_id NOT IN (SELECT run_id FROM pipeline_runs WHERE status = 'running' AND run_id IS NOT NULL)
    AND r.vintage_date <= (SELECT max(vintage_date) - INTERVAL 30 DAY FROM raw_observations)),
parsed AS (
  SELECT series_id, observation_date, vintage_date, run_id, (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) + 0.0 AS value FROM src),
good AS (SELECT * FROM parsed WHERE value IS NOT NULL),
latest AS (
  SELECT series_id, observation_date, max(vintage_date) AS vd FROM good GROUP BY ALL),
latest_run AS (
  SELECT g.series_id, g.observation_date, g.vintage_date, max(g.run_id) AS run_id
  FROM good g JOIN latest l ON g.series_id = l.series_id AND g.observation_date = l.observation_date AND g.vintage_date = l.vd
  GROUP BY ALL),
facts AS (
  SELECT g.series_id, g.observation_date, max(g.value) AS value, g.vintage_date AS loaded_at
  FROM good g JOIN latest_run l USING (series_id, observation_date, vintage_date, run_id) GROUP BY ALL),
revised AS (
  SELECT series_id, observation_date, count(DISTINCT value) > 1 AS is_revised FROM good GROUP BY ALL)
SELECT f.series_id, f.observation_date, f.value, r.is_revised, f.loaded_at FROM facts f JOIN revised r USING (series_id, observation_date)
