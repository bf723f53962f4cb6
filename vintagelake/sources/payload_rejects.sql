-- Requests of a run with no valid response, with the reason of the latest one.
WITH
-- include: chosen_responses
SELECT run_id, series_id, kind, http_status, reason FROM chosen WHERE reason IS NOT NULL
