-- Unadjusted monthly series without their yearly pattern.
WITH
-- include: monthly
, chosen AS (
  SELECT *, count(*) OVER (PARTITION BY series_id) AS n FROM panel
  WHERE series_id IN (SELECT series_id FROM dim_series
                      WHERE frequency LIKE 'Monthly%' AND seasonal_adjustment = 'Not Seasonally Adjusted')),
deviating AS (
  SELECT series_id, month, value,
         value - (lag(value, 6) OVER o / 2 + sum(value) OVER (o ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) + lead(value, 6) OVER o / 2) / 12 AS deviation
  FROM chosen WHERE n >= 24 WINDOW o AS (PARTITION BY series_id ORDER BY month)),
patterns AS (SELECT series_id, month(month) AS calendar_month, avg(deviation) AS pattern FROM deviating GROUP BY ALL)
SELECT d.series_id, d.month, d.value,
       d.value - (p.pattern - (SELECT avg(q.pattern) FROM patterns q WHERE q.series_id = d.series_id)) AS adjusted
FROM deviating d JOIN patterns p ON p.series_id = d.series_id AND p.calendar_month = month(d.month)
