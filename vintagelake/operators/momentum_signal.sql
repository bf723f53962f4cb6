-- Unemployment above its value three rows earlier.
WITH spread AS (
  SELECT series_id, observation_date,
         CAST(CASE WHEN value < 0 AND NOT isnan(value) THEN 1 ELSE 0 END AS INTEGER) AS flag
  FROM fact_observations WHERE series_id = 'T10Y2Y'),
unemp AS (
  SELECT series_id, observation_date,
         CAST(CASE WHEN value > prev AND NOT isnan(value) AND NOT isnan(prev) THEN 1 ELSE 0 END AS INTEGER) AS flag
  FROM (SELECT *, lag(value, 3) OVER (PARTITION BY series_id ORDER BY observation_date) AS prev
        FROM fact_observations WHERE series_id = 'UNRATE')),
claims AS (
  SELECT series_id, observation_date,
         CAST(CASE WHEN value > CAST(1.15 AS DOUBLE) * m AND NOT isnan(value) AND NOT isnan(m) THEN 1 ELSE 0 END AS INTEGER) AS flag
  FROM (SELECT *, avg(value) OVER (PARTITION BY series_id ORDER BY observation_date
                                   ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS m
        FROM fact_observations WHERE series_id = 'ICSA')),
signals AS (
  SELECT d.observation_date, max(s.flag) AS yield_curve_inverted,
         coalesce(max(u.flag), 0) AS unemployment_rising, coalesce(max(c.flag), 0) AS claims_elevated
  FROM (SELECT DISTINCT observation_date FROM spread) d
  JOIN spread s USING (observation_date)
  LEFT JOIN unemp u USING (observation_date) LEFT JOIN claims c USING (observation_date)
  GROUP BY d.observation_date),
scored AS (
  SELECT observation_date, CAST(yield_curve_inverted AS INTEGER) AS yield_curve_inverted,
         CAST(unemployment_rising AS INTEGER) AS unemployment_rising, CAST(claims_elevated AS INTEGER) AS claims_elevated,
         CAST(yield_curve_inverted + unemployment_rising + claims_elevated AS INTEGER) AS signal_score,
         CASE WHEN yield_curve_inverted + unemployment_rising + claims_elevated >= 2 THEN 'ELEVATED'
              WHEN yield_curve_inverted + unemployment_rising + claims_elevated = 1 THEN 'WATCH' ELSE 'NORMAL' END AS risk_level
  FROM signals)
SELECT * FROM unemp
