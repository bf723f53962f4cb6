-- Share of rising series by month and category.
WITH
-- include: monthly
, pairs AS (
  SELECT p.month, d.category, p.value, b.value AS before
  FROM panel p JOIN panel b ON b.series_id = p.series_id AND b.month = p.month - INTERVAL 3 MONTH
  LEFT JOIN dim_series d ON d.series_id = p.series_id)
SELECT month, category, count(*) AS series, count(*) FILTER (WHERE value > before) AS rising, count(*) FILTER (WHERE value < before) AS falling,
       100 * (count(*) FILTER (WHERE value > before) + 0.5 * count(*) FILTER (WHERE value = before)) / count(*) AS diffusion
FROM pairs GROUP BY month, category
