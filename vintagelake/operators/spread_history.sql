-- Newest 500 rows of the spread, oldest first.
WITH curve AS (
  SELECT l.observation_date, l.v AS rate_10y, s.v AS rate_2y, t.v AS spread,
         CASE WHEN t.v IS NULL THEN NULL WHEN isnan(t.v) THEN false ELSE t.v < 0 END AS inverted
  FROM (SELECT observation_date, max(value) AS v FROM fact_observations WHERE series_id = 'DGS10' GROUP BY 1) l
  JOIN (SELECT observation_date, max(value) AS v FROM fact_observations WHERE series_id = 'DGS2' GROUP BY 1) s USING (observation_date)
  JOIN (SELECT observation_date, max(value) AS v FROM fact_observations WHERE series_id = 'T10Y2Y' GROUP BY 1) t USING (observation_date))
SELECT observation_date, spread, inverted FROM (SELECT * FROM curve ORDER BY observation_date DESC LIMIT 500)
ORDER BY observation_date
