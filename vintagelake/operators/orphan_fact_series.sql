-- Series with facts but no dimension row.
SELECT series_id, count(*) AS fact_rows, max(observation_date) AS newest_date FROM fact_observations
WHERE series_id NOT IN (SELECT series_id FROM dim_series WHERE series_id IS NOT NULL) GROUP BY series_id
