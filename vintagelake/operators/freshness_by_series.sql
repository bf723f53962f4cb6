-- Newest date, age and staleness of every series.
SELECT f.series_id, d.frequency, f.newest_date, CAST((SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations) - f.newest_date AS BIGINT) AS age_days,
       (SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations) - f.newest_date > 75 AS stale
FROM (SELECT series_id, max(observation_date) AS newest_date FROM fact_observations GROUP BY series_id) f
LEFT JOIN dim_series d USING (series_id)
