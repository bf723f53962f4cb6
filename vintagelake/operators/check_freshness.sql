-- The consumer price series is at most 75 days old.
SELECT * FROM (SELECT 'freshness', CAST((SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations) - max(observation_date) FILTER (WHERE series_id = 'CPIAUCSL') AS BIGINT), coalesce((SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations) - max(observation_date) FILTER (WHERE series_id = 'CPIAUCSL') <= 75, false) FROM fact_observations) AS t("check", observed, passed)
