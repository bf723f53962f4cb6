-- Series measured in money at the newest consumer prices.
WITH
-- include: monthly
, levels AS (
  SELECT month, value AS level, (SELECT arg_max(value, month) FROM panel WHERE series_id = 'CPIAUCSL') AS base
  FROM panel WHERE series_id = 'CPIAUCSL')
SELECT p.series_id, p.month, p.value, p.value * l.base / l.level AS real_value
FROM panel p JOIN levels l USING (month)
WHERE l.level > 0 AND p.series_id IN (SELECT series_id FROM dim_series WHERE units ILIKE '%dollars%' AND units NOT ILIKE '%chained%')
