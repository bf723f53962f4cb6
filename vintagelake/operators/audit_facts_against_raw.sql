-- Stored facts that contradict the replayed raw layer.
WITH
-- include: versions
, rebuilt AS (
  SELECT series_id, observation_date, arg_max(value, version) AS value,
         -- a vintage that gives two values counts as revised too
         (SELECT count(DISTINCT r.value) > 1 FROM (SELECT series_id, observation_date, (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) + 0.0 AS value FROM raw_observations WHERE run_id NOT IN (SELECT run_id FROM pipeline_runs WHERE status = 'running')) r
          WHERE r.series_id = v.series_id AND r.observation_date = v.observation_date) AS is_revised
  FROM versions v GROUP BY series_id, observation_date)
SELECT * FROM (
  SELECT b.series_id, b.observation_date,
         CASE WHEN f.series_id IS NULL THEN 'missing' WHEN f.value IS DISTINCT FROM b.value THEN 'value'
              WHEN b.is_revised AND f.is_revised IS NOT TRUE THEN 'flag' END AS problem,
         f.value AS fact_value, b.value AS raw_value
  FROM rebuilt b LEFT JOIN fact_observations f USING (series_id, observation_date))
WHERE problem IS NOT NULL
