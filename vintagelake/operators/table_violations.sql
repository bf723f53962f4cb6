-- NULLs in required columns and repeated keys of the stored tables.
WITH rules AS (
  SELECT 'fact_observations' AS table_name, 'not_null' AS rule, 'series_id' AS column_name, count(*) FILTER (WHERE series_id IS NULL) AS violations FROM fact_observations
  UNION ALL SELECT 'fact_observations', 'not_null', 'observation_date', count(*) FILTER (WHERE observation_date IS NULL) FROM fact_observations
  UNION ALL SELECT 'fact_observations', 'not_null', 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM fact_observations
  UNION ALL SELECT 'fact_observations', 'unique_key', 'series_id,observation_date', count(*) FROM (
    SELECT series_id, observation_date FROM fact_observations WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'dim_series', 'not_null', 'series_id', count(*) FILTER (WHERE series_id IS NULL) FROM dim_series
  UNION ALL SELECT 'dim_series', 'not_null', 'title', count(*) FILTER (WHERE title IS NULL) FROM dim_series
  UNION ALL SELECT 'dim_series', 'unique_key', 'series_id', count(*) FROM (
    SELECT series_id FROM dim_series WHERE series_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'pipeline_runs', 'not_null', 'run_id', count(*) FILTER (WHERE run_id IS NULL) FROM pipeline_runs
  UNION ALL SELECT 'pipeline_runs', 'not_null', 'started_at', count(*) FILTER (WHERE started_at IS NULL) FROM pipeline_runs
  UNION ALL SELECT 'pipeline_runs', 'unique_key', 'run_id', count(*) FROM (
    SELECT run_id FROM pipeline_runs WHERE run_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'raw_observations', 'not_null', 'series_id', count(*) FILTER (WHERE series_id IS NULL) FROM raw_observations
  UNION ALL SELECT 'raw_observations', 'not_null', 'observation_date', count(*) FILTER (WHERE observation_date IS NULL) FROM raw_observations
  UNION ALL SELECT 'raw_observations', 'not_null', 'vintage_date', count(*) FILTER (WHERE vintage_date IS NULL) FROM raw_observations
  UNION ALL SELECT 'raw_observations', 'not_null', 'run_id', count(*) FILTER (WHERE run_id IS NULL) FROM raw_observations)
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM rules WHERE violations > 0
