-- Newest stored date per series.
SELECT series_id, max(observation_date) AS watermark FROM fact_observations GROUP BY series_id
