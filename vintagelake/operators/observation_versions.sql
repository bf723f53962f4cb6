-- Versions of every observation with their validity.
WITH
-- include: versions
SELECT series_id, observation_date, version, value, valid_from, valid_to FROM versions
