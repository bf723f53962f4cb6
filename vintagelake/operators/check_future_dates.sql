-- No observation after the day of the last load.
SELECT * FROM (SELECT 'future_dates', CAST(count(*) FILTER (WHERE observation_date > (SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations)) AS BIGINT), count(*) FILTER (WHERE observation_date > (SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations)) = 0 FROM fact_observations) AS t("check", observed, passed)
