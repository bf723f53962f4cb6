-- Trailing 3, 6 and 12 row means per series, NULL values removed first.
WITH v AS (SELECT series_id, observation_date, value FROM fact_observations WHERE value IS NOT NULL)
SELECT v.series_id, d.title, d.frequency, v.observation_date, v.value,
       avg(v.value) OVER (PARTITION BY v.series_id ORDER BY v.observation_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3p,
       avg(v.value) OVER (PARTITION BY v.series_id ORDER BY v.observation_date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_6p,
       avg(v.value) OVER (PARTITION BY v.series_id ORDER BY v.observation_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12p
FROM v LEFT JOIN dim_series d USING (series_id)
