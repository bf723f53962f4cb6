-- One value per series and month, without holes.
WITH
-- include: monthly
SELECT series_id, month, value, observations FROM panel
