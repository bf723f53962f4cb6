-- Values more than ten median distances from the median of the 25 before.
WITH recent AS (
  SELECT series_id, observation_date, value, list(value) OVER o AS before, median(value) OVER o AS usual
  FROM fact_observations WHERE isfinite(value)
  WINDOW o AS (PARTITION BY series_id ORDER BY observation_date ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)),
spreads AS (
  SELECT series_id, observation_date, value, usual, list_median(list_transform(before, lambda v: abs(v - usual))) AS spread
  FROM recent WHERE len(before) = 25)
SELECT series_id, observation_date, value, usual, spread FROM spreads
WHERE spread > 0 AND abs(value - usual) > 10 * spread
