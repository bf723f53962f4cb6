-- At least 30 distinct series.
SELECT * FROM (SELECT 'series_coverage', CAST(count(DISTINCT series_id) AS BIGINT), count(DISTINCT series_id) >= 30 FROM fact_observations) AS t("check", observed, passed)
