-- The four post-load checks.
SELECT * FROM (SELECT 'null_series_id' AS "check", CAST(count(*) FILTER (WHERE series_id IS NULL) AS BIGINT) AS observed, count(*) FILTER (WHERE series_id IS NULL) = 0 AS passed FROM fact_observations) AS t("check", observed, passed)
UNION ALL
SELECT * FROM (SELECT 'future_dates', CAST(count(*) FILTER (WHERE observation_date > (SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations)) AS BIGINT), count(*) FILTER (WHERE observation_date > (SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations)) = 0 FROM fact_observations) AS t("check", observed, passed)
UNION ALL
SELECT * FROM (SELECT 'freshness', CAST((SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations) - max(observation_date) FILTER (WHERE series_id = 'CPIAUCSL') AS BIGINT), coalesce((SELECT CAST(max(loaded_at) AS DATE) FROM fact_observations) - max(observation_date) FILTER (WHERE series_id = 'CPIAUCSL') <= 75, false) FROM fact_observations) AS t("check", observed, passed)
UNION ALL
SELECT * FROM (SELECT 'series_coverage', CAST(count(DISTINCT series_id) AS BIGINT), count(DISTINCT series_id) >= 30 FROM fact_observations) AS t("check", observed, passed)
