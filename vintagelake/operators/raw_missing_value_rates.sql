-- Missing-marker and unparseable shares of raw rows per series.
SELECT series_id, count(*) AS raw_rows, count(*) FILTER (WHERE value = '.') AS missing_rows,
       count(*) FILTER (WHERE value IS NULL OR (value <> '.' AND (CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) WHEN regexp_full_match(value, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(value, '(?i)\+?(inf|infinity)') THEN CAST('Infinity' AS DOUBLE) WHEN regexp_full_match(value, '(?i)-(inf|infinity)') THEN CAST('-Infinity' AS DOUBLE) END) IS NULL)) AS unparseable_rows,
       count(*) FILTER (WHERE value = '.') / count(*) AS missing_share
FROM raw_observations GROUP BY series_id
