-- Per series: observations moved between first release and latest vintage.
WITH history AS (
WITH parsed AS (
    SELECT series_id, observation_date, vintage_date, run_id, (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) + 0.0 AS value FROM raw_observations),
  per_vintage AS (
    SELECT series_id, observation_date, vintage_date, run_id, max(value) AS value FROM parsed WHERE value IS NOT NULL GROUP BY ALL),
  stepped AS (
    SELECT *, lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY vintage_date, run_id) AS prev,
           row_number() OVER (PARTITION BY series_id, observation_date ORDER BY vintage_date, run_id) AS first_rank,
           row_number() OVER (PARTITION BY series_id, observation_date ORDER BY vintage_date DESC, run_id DESC) AS last_rank
    FROM per_vintage)
  SELECT series_id, observation_date, count(*) AS vintages, count(DISTINCT value) AS distinct_values,
         count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM value) AS revisions,
         max(value) FILTER (WHERE first_rank = 1) AS first_value, max(vintage_date) FILTER (WHERE first_rank = 1) AS first_vintage,
         max(value) FILTER (WHERE last_rank = 1) AS latest_value, max(vintage_date) FILTER (WHERE last_rank = 1) AS latest_vintage
  FROM stepped GROUP BY series_id, observation_date)
SELECT series_id, count(*) AS keys, count(*) FILTER (WHERE first_value IS DISTINCT FROM latest_value) AS revised_keys,
       avg(abs(latest_value - first_value)) FILTER (WHERE NOT isnan(first_value) AND NOT isnan(latest_value)
           AND NOT isinf(first_value) AND NOT isinf(latest_value)) AS mean_abs_revision
FROM history GROUP BY series_id
