-- Lead at which each series correlates most with the jobless rate.
WITH
-- include: monthly
, changes AS (
  SELECT series_id, month, round(value - lag(value) OVER (PARTITION BY series_id ORDER BY month), 9) AS change FROM panel),
pairs AS (
  SELECT s.series_id, k AS lead_months, s.change AS x, t.change AS y
  FROM changes s, range(13) AS l(k), changes t
  WHERE s.series_id <> 'UNRATE' AND t.series_id = 'UNRATE' AND t.month = s.month + to_months(CAST(k AS INTEGER))
    AND s.change IS NOT NULL AND t.change IS NOT NULL),
scored AS (
  SELECT series_id, lead_months, round(corr(x, y), 6) AS correlation, count(*) AS months
  FROM pairs GROUP BY ALL
  HAVING count(*) >= 12 AND min(x) < max(x) AND min(y) < max(y))
SELECT series_id, CAST(lead_months AS INTEGER) AS lead_months, correlation, months FROM scored
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY abs(correlation) DESC, lead_months) = 1
