-- Responses and series per run, kind and status.
SELECT run_id, kind, http_status, count(*) AS responses, count(DISTINCT series_id) AS series
FROM api_responses GROUP BY ALL
