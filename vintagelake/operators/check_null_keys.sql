-- No fact row lacks a series id.
SELECT * FROM (SELECT 'null_series_id' AS "check", CAST(count(*) FILTER (WHERE series_id IS NULL) AS BIGINT) AS observed, count(*) FILTER (WHERE series_id IS NULL) = 0 AS passed FROM fact_observations) AS t("check", observed, passed)
