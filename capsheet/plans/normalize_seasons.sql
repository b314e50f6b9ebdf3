-- Distinct season labels of the request log with their end year, parsed like the service.
WITH s AS (SELECT DISTINCT season FROM request_log WHERE season IS NOT NULL),
p AS (
  SELECT season, len(string_split(season, '-')) AS n,
    regexp_replace(string_split(season, '-')[1], '^\s+|\s+$', '', 'g') AS l,
    regexp_replace(string_split(season, '-')[2], '^\s+|\s+$', '', 'g') AS r
  FROM s
)
SELECT season,
  CASE WHEN n = 2 AND regexp_matches(l, '^[+-]?[0-9]+$') AND regexp_matches(r, '^[+-]?[0-9]+$') THEN
    TRY_CAST(CASE WHEN r = '00' THEN CAST(l AS BIGINT) + 1
         WHEN CAST(r AS BIGINT) < CAST(right(CAST(CAST(l AS BIGINT) AS VARCHAR), 2) AS BIGINT)
           THEN TRY_CAST(left(CAST(CAST(l AS BIGINT) AS VARCHAR), 2) || r AS BIGINT)
         ELSE CAST(l AS BIGINT) + 1 END AS INTEGER)
  END AS year
FROM p
