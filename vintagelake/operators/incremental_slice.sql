-- Chosen observations of every landed run at or after the watermarks.
WITH
-- include: chosen_responses
, watermarks AS (SELECT series_id, max(observation_date) AS watermark FROM fact_observations GROUP BY series_id)
SELECT o.run_id, o.series_id, o.observation_date, o.value
FROM chosen_observations o LEFT JOIN watermarks w USING (series_id)
WHERE w.watermark IS NULL OR o.observation_date >= w.watermark
