-- Observations new or revised in the 30 days before the newest vintage.
WITH src AS (
  SELECT r.* FROM raw_observations r
  WHERE r.run_id NOT IN (SELECT run_id FROM pipeline_runs WHERE status = 'running' AND run_id IS NOT NULL)
    AND r.vintage_date <= (SELECT max(vintage_date) FROM raw_observations)),
good AS (
  SELECT * FROM (SELECT series_id, observation_date, vintage_date, run_id, (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) + 0.0 AS value FROM src)
  WHERE value IS NOT NULL),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY series_id, observation_date ORDER BY vintage_date DESC, run_id DESC) AS after_rank
  FROM good),
before_ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY series_id, observation_date ORDER BY vintage_date DESC, run_id DESC) AS before_rank
  FROM good WHERE vintage_date <= (SELECT max(vintage_date) - INTERVAL 30 DAY FROM raw_observations)),
after_state AS (SELECT series_id, observation_date, max(value) AS value FROM ranked WHERE after_rank = 1 GROUP BY ALL),
before_state AS (SELECT series_id, observation_date, max(value) AS value FROM before_ranked WHERE before_rank = 1 GROUP BY ALL)
SELECT a.series_id, a.observation_date, CASE WHEN b.series_id IS NULL THEN 'new' ELSE 'revised' END AS change,
       b.value AS value_before, a.value AS value_after
FROM after_state a LEFT JOIN before_state b USING (series_id, observation_date)
WHERE b.series_id IS NULL OR b.value IS DISTINCT FROM a.value
