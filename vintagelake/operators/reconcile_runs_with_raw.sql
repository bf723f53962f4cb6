-- Runs whose ledger row count disagrees with the raw layer.
WITH r AS (SELECT run_id, count(*) AS n FROM raw_observations GROUP BY run_id)
SELECT coalesce(p.run_id, r.run_id) AS run_id, p.status, p.rows_loaded AS ledger_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS raw_rows
FROM pipeline_runs p FULL OUTER JOIN r ON p.run_id = r.run_id
WHERE p.rows_loaded IS NULL OR p.rows_loaded <> coalesce(r.n, 0)
