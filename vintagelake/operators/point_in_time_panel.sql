-- Newest value of each series as known at every month end.
WITH
-- include: versions
, ends AS (
  SELECT CAST(last_day(m) AS DATE) AS as_of_date
  FROM (SELECT CAST(min(vintage_date) AS DATE) AS lo, CAST(max(vintage_date) AS DATE) AS hi FROM raw_observations),
       range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS t(m)
  WHERE last_day(m) >= lo AND last_day(m) < hi)
SELECT as_of_date, series_id, max(observation_date) AS observation_date, arg_max(value, observation_date) AS value
FROM ends JOIN versions ON observation_date <= as_of_date AND valid_from < as_of_date + INTERVAL 1 DAY
  AND (valid_to IS NULL OR valid_to >= as_of_date + INTERVAL 1 DAY)
GROUP BY as_of_date, series_id
