-- Expected dates with no fact row: the whole expected calendar of each series
-- from its first date to its newest date not after the day of the last write,
-- minus the dates present.
WITH as_of AS (SELECT CAST(max(loaded_at) AS DATE) AS d FROM fact_observations),
dates AS (
  SELECT series_id, observation_date FROM fact_observations, as_of
  WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND observation_date <= coalesce(as_of.d, observation_date)),
dim_frequency AS (
  SELECT series_id, frequency FROM (
    SELECT series_id, frequency, row_number() OVER (PARTITION BY series_id ORDER BY last_updated DESC NULLS LAST, frequency DESC) AS rn
    FROM dim_series WHERE series_id IS NOT NULL AND frequency IS NOT NULL) WHERE rn = 1),
catalog_frequency AS (
  SELECT id AS series_id, min(frequency) AS frequency FROM series_catalog WHERE id IS NOT NULL GROUP BY id),
frequency AS (
  SELECT series_id, coalesce(d.frequency, c.frequency) AS frequency
  FROM dim_frequency d FULL JOIN catalog_frequency c USING (series_id)),
bounds AS (
  SELECT series_id, f.frequency, lower(trim(f.frequency)) AS t, min(observation_date) AS first_date, max(observation_date) AS last_date
  FROM dates JOIN frequency f USING (series_id) WHERE f.frequency IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT series_id, frequency, CAST(first_date + to_days(CAST(k AS INTEGER)) AS DATE) AS d, t, first_date, last_date
  FROM bounds, range(0, last_date - first_date + 1) r(k)
  WHERE t LIKE 'daily%' OR t LIKE 'weekly%'
  UNION ALL
  SELECT series_id, frequency, CAST(first_date + to_months(CAST(k AS INTEGER) * s.step) AS DATE) AS d, t, first_date, last_date
  FROM bounds JOIN (VALUES ('monthly', 1), ('quarterly', 3), ('annual', 12)) s(name, step) ON starts_with(t, s.name),
       range(0, CAST(datediff('month', first_date, last_date) / s.step AS BIGINT) + 2) r(k)),
expected AS (
  SELECT series_id, frequency, d FROM grid
  WHERE d <= last_date
    AND CASE WHEN t LIKE 'daily%' THEN t LIKE '%7-day%' OR isodow(d) < 6
             WHEN t LIKE 'weekly%' THEN (d - first_date) % 7 = 0
             ELSE TRUE END)
SELECT e.series_id, e.frequency, e.d AS missing_date FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM dates x WHERE x.series_id = e.series_id AND x.observation_date = e.d)
