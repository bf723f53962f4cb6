-- Factor scores and regime as of every month end.
WITH inputs AS (
  SELECT CASE series_id WHEN 'T10Y2Y' THEN 'yield_curve' WHEN 'UNRATE' THEN 'unemployment'
                        WHEN 'USSLIND' THEN 'leading_index' WHEN 'RECPROUSM156N' THEN 'recession_prob' END AS factor,
         observation_date, value AS input
  FROM fact_observations
  WHERE series_id IN ('T10Y2Y', 'UNRATE', 'USSLIND', 'RECPROUSM156N') AND value IS NOT NULL
  UNION ALL
  SELECT 'cpi_trend', c.observation_date,
         CASE WHEN p.value <> 0 THEN round((c.value - p.value) / abs(p.value) * 100.0 * 100.0) / 100.0 + 0.0 END
  FROM (SELECT * FROM fact_observations WHERE series_id = 'CPIAUCSL' AND value IS NOT NULL) c
  JOIN (SELECT * FROM fact_observations WHERE series_id = 'CPIAUCSL' AND value IS NOT NULL) p
    ON p.observation_date = CAST(c.observation_date - INTERVAL 1 YEAR AS DATE)
  WHERE p.value <> 0),
bounds AS (
  SELECT min(observation_date) AS lo, max(observation_date) AS hi FROM fact_observations
  WHERE series_id IN ('T10Y2Y', 'UNRATE', 'CPIAUCSL', 'USSLIND', 'RECPROUSM156N')),
ends AS (
  SELECT CAST(last_day(m) AS DATE) AS as_of_date
  FROM bounds, range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS t(m)
  WHERE last_day(m) >= lo AND last_day(m) <= hi),
as_of_inputs AS (
  SELECT e.as_of_date, i.factor, arg_max(i.input, i.observation_date) AS input
  FROM ends e JOIN inputs i ON i.observation_date <= e.as_of_date
  GROUP BY e.as_of_date, i.factor),
scores AS (SELECT as_of_date, factor, CAST(CASE
    WHEN isnan(input) THEN CASE factor WHEN 'yield_curve' THEN 1 WHEN 'unemployment' THEN -2 WHEN 'cpi_trend' THEN -2
                                       WHEN 'leading_index' THEN -1 ELSE -2 END
    WHEN factor = 'yield_curve' THEN CASE WHEN input < 0 THEN -2 WHEN input < 0.5 THEN -1 ELSE 1 END
    WHEN factor = 'unemployment' THEN CASE WHEN input < 4.0 THEN 2 WHEN input < 5.5 THEN 0 ELSE -2 END
    WHEN factor = 'cpi_trend' THEN CASE WHEN input < 2.5 THEN 2 WHEN input < 4.0 THEN 0 ELSE -2 END
    WHEN factor = 'leading_index' THEN CASE WHEN input > 0 THEN 1 ELSE -1 END
    ELSE CASE WHEN input < 10 THEN 1 WHEN input < 30 THEN 0 ELSE -2 END END AS INTEGER) AS score FROM as_of_inputs)
SELECT as_of_date, factor, score, CAST(sum(score) OVER (PARTITION BY as_of_date) AS INTEGER) AS composite_score,
       CASE WHEN sum(score) OVER (PARTITION BY as_of_date) >= 3 THEN 'EXPANSION' WHEN sum(score) OVER (PARTITION BY as_of_date) >= -1 THEN 'NEUTRAL' ELSE 'CONTRACTION' END AS macro_regime
FROM scores
