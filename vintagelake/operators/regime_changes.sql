-- Successful runs whose regime differs from the previous successful run's.
SELECT run_id, finished_at, from_regime, macro_regime AS to_regime
FROM (SELECT run_id, finished_at, macro_regime,
             lag(macro_regime) OVER (ORDER BY finished_at, run_id) AS from_regime
      FROM pipeline_runs WHERE status = 'success' AND macro_regime IS NOT NULL AND finished_at IS NOT NULL)
WHERE from_regime IS NOT NULL AND from_regime <> macro_regime
