-- Raw rows of runs that did not finish successfully.
SELECT r.run_id, p.status, p.started_at, r.raw_rows, r.raw_series
FROM (SELECT run_id, count(*) AS raw_rows, count(DISTINCT series_id) AS raw_series FROM raw_observations GROUP BY run_id) r
LEFT JOIN pipeline_runs p USING (run_id)
WHERE p.status IS NULL OR p.status <> 'success'
