-- Each series' newest year-over-year row.
WITH yoy AS (
  SELECT c.series_id, d.title, d.units, d.frequency, c.observation_date, c.value, p.value AS value_prior_year,
         CASE WHEN p.value <> 0 THEN round((c.value - p.value) / abs(p.value) * 100.0 * 100.0) / 100.0 + 0.0 END AS yoy_pct_change
  FROM (SELECT * FROM fact_observations WHERE value IS NOT NULL) c
  JOIN (SELECT * FROM fact_observations WHERE value IS NOT NULL) p
    ON p.series_id = c.series_id AND p.observation_date = CAST(c.observation_date - INTERVAL 1 YEAR AS DATE)
  LEFT JOIN dim_series d ON d.series_id = c.series_id)
SELECT series_id, title, units, frequency, observation_date, value, value_prior_year, yoy_pct_change
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) AS rn FROM yoy) WHERE rn = 1
