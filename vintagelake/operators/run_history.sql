-- Newest 10 runs.
SELECT * FROM pipeline_runs ORDER BY started_at DESC, run_id DESC LIMIT 10
