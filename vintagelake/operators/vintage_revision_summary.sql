-- Per vintage: observations first sent, revised or re-sent unchanged.
WITH parsed AS (
  SELECT series_id, observation_date, vintage_date, run_id, (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) + 0.0 AS value FROM raw_observations),
per_vintage AS (
  SELECT series_id, observation_date, vintage_date, run_id, max(value) AS value FROM parsed WHERE value IS NOT NULL GROUP BY ALL),
stepped AS (
  SELECT *, lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY vintage_date, run_id) AS prev
  FROM per_vintage)
SELECT run_id, vintage_date, count(*) AS keys_sent, count(*) FILTER (WHERE prev IS NULL) AS first_sent,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM value) AS revised,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev IS NOT DISTINCT FROM value) AS unchanged,
       avg(abs(value - prev)) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM value
           AND NOT isnan(prev) AND NOT isnan(value) AND NOT isinf(prev) AND NOT isinf(value)) AS mean_abs_revision
FROM stepped GROUP BY run_id, vintage_date
