-- Every observation of every valid observations response, value text as sent.
WITH
-- include: chosen_responses
SELECT c.run_id, c.series_id, CAST(e.el ->> '$.date' AS DATE) AS observation_date, e.el ->> '$.value' AS value
FROM classified c JOIN elements e USING (rid)
WHERE c.kind = 'observations' AND c.reason IS NULL
