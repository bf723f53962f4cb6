-- Series whose current stretch of successful runs without a newer date sent
-- with a parsed value is at least three runs and longer than every earlier one.
WITH per_run AS (
  SELECT series_id, run_id, vintage_date,
         max(observation_date) FILTER (WHERE regexp_full_match(value, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')) AS newest
  FROM raw_observations WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
  GROUP BY series_id, run_id, vintage_date),
ok AS (
  SELECT * FROM per_run WHERE run_id IN (SELECT run_id FROM pipeline_runs WHERE status = 'success')),
carried AS (
  SELECT series_id, vintage_date,
         max(newest) OVER (PARTITION BY series_id ORDER BY vintage_date, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wm,
         row_number() OVER (PARTITION BY series_id ORDER BY vintage_date, run_id) AS pos
  FROM ok),
stepped AS (
  SELECT *, wm IS NOT NULL AND (lag(wm) OVER (PARTITION BY series_id ORDER BY pos) IS NULL
            OR wm > lag(wm) OVER (PARTITION BY series_id ORDER BY pos)) AS advanced
  FROM carried),
advances AS (
  SELECT series_id, pos, pos - lag(pos) OVER (PARTITION BY series_id ORDER BY pos) - 1 AS stretch
  FROM stepped WHERE advanced),
summary AS (
  SELECT s.series_id, max(wm) AS watermark, max(vintage_date) FILTER (WHERE advanced) AS last_advanced_vintage,
         coalesce(max(pos) FILTER (WHERE advanced), 0) AS last_advance, count(*) AS runs,
         (SELECT coalesce(max(stretch), 0) FROM advances a WHERE a.series_id = s.series_id) AS longest
  FROM stepped s GROUP BY s.series_id)
SELECT series_id, watermark, last_advanced_vintage, CAST(runs - last_advance AS BIGINT) AS runs_since_advance,
       CAST(longest AS BIGINT) AS longest_earlier_stretch, CAST(runs AS BIGINT) AS runs
FROM summary WHERE runs - last_advance >= 3 AND runs - last_advance > longest
