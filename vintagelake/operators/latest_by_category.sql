-- Latest values ranked by category, title and series id.
WITH v AS (SELECT series_id, observation_date, value FROM fact_observations WHERE value IS NOT NULL),
newest AS (SELECT series_id, max(observation_date) AS observation_date FROM v GROUP BY series_id),
latest AS (
  SELECT n.series_id, d.title, d.units, d.frequency, d.category, n.observation_date, v.value
  FROM newest n JOIN v USING (series_id, observation_date) LEFT JOIN dim_series d USING (series_id))
SELECT row_number() OVER (ORDER BY category COLLATE "C" ASC NULLS LAST, title COLLATE "C" ASC NULLS LAST, series_id COLLATE "C") AS position,
       series_id, title, units, frequency, category, observation_date, value FROM latest
