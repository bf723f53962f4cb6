-- Facts after merging the raw rows of the newest vintage.
WITH latest_run AS (SELECT run_id, vintage_date FROM raw_observations ORDER BY vintage_date DESC, run_id DESC LIMIT 1),
run_rows AS (SELECT * FROM raw_observations WHERE run_id = (SELECT run_id FROM latest_run)),
batch AS (
  SELECT series_id, observation_date, max(v) AS value FROM (
    SELECT series_id, observation_date, (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) + 0.0 AS v FROM run_rows) WHERE v IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT v) = 1),
merged AS (
  SELECT coalesce(f.series_id, b.series_id) AS series_id, coalesce(f.observation_date, b.observation_date) AS observation_date,
         CASE WHEN b.series_id IS NOT NULL THEN b.value ELSE f.value END AS value,
         CASE WHEN b.series_id IS NULL THEN f.is_revised
              WHEN f.series_id IS NULL THEN false
              WHEN f.value IS NOT DISTINCT FROM b.value THEN f.is_revised
              ELSE true END AS is_revised,
         CASE WHEN b.series_id IS NOT NULL THEN (SELECT vintage_date FROM latest_run) ELSE f.loaded_at END AS loaded_at
  FROM fact_observations f FULL OUTER JOIN batch b
    ON f.series_id = b.series_id AND f.observation_date = b.observation_date)
SELECT * FROM merged
