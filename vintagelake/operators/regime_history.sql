-- Newest 20 runs with a regime.
SELECT run_id, started_at, macro_regime, rows_loaded, status FROM pipeline_runs
WHERE macro_regime IS NOT NULL ORDER BY started_at DESC, run_id DESC LIMIT 20
