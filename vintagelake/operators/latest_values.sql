-- Newest non-NULL observation per series with its metadata.
WITH v AS (SELECT series_id, observation_date, value FROM fact_observations WHERE value IS NOT NULL),
newest AS (SELECT series_id, max(observation_date) AS observation_date FROM v GROUP BY series_id)
SELECT n.series_id, d.title, d.units, d.frequency, d.category, n.observation_date, v.value
FROM newest n JOIN v USING (series_id, observation_date) LEFT JOIN dim_series d USING (series_id)
