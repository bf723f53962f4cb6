-- Spells of consecutive inverted rows of the yield curve.
WITH curve AS (
  SELECT l.observation_date, l.v AS rate_10y, s.v AS rate_2y, t.v AS spread,
         CASE WHEN t.v IS NULL THEN NULL WHEN isnan(t.v) THEN false ELSE t.v < 0 END AS inverted
  FROM (SELECT observation_date, max(value) AS v FROM fact_observations WHERE series_id = 'DGS10' GROUP BY 1) l
  JOIN (SELECT observation_date, max(value) AS v FROM fact_observations WHERE series_id = 'DGS2' GROUP BY 1) s USING (observation_date)
  JOIN (SELECT observation_date, max(value) AS v FROM fact_observations WHERE series_id = 'T10Y2Y' GROUP BY 1) t USING (observation_date)),
ranked AS (SELECT observation_date, spread, coalesce(inverted, false) AS inv,
                  row_number() OVER (ORDER BY observation_date) AS pos FROM curve),
spells AS (SELECT *, pos - row_number() OVER (ORDER BY observation_date) AS island FROM ranked WHERE inv)
SELECT min(observation_date) AS start_date, max(observation_date) AS end_date, count(*) AS days,
       min(spread) AS min_spread FROM spells GROUP BY island
