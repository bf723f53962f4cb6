-- Keys given several different parsed values within one run.
WITH
-- include: chosen_responses
, vals AS (
  SELECT run_id, series_id, observation_date, (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) + 0.0 AS v FROM chosen_observations)
SELECT run_id, series_id, observation_date, count(DISTINCT v) AS n_values, min(v) AS min_value, max(v) AS max_value
FROM vals WHERE v IS NOT NULL GROUP BY ALL HAVING count(DISTINCT v) > 1
