-- Raw rows written more than once.
SELECT series_id, observation_date, value, vintage_date, run_id, count(*) AS copies
FROM raw_observations GROUP BY ALL HAVING count(*) > 1
