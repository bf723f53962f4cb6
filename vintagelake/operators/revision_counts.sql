-- Revised observations per series.
SELECT series_id, count(*) AS revision_count FROM fact_observations WHERE is_revised GROUP BY series_id
