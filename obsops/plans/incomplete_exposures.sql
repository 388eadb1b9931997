WITH c AS (
  SELECT DISTINCT obs, path,
         regexp_extract(path, '^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$', 1) AS night,
         regexp_extract(path, '^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$', 2) AS prefix,
         regexp_extract(path, '^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$', 3) AS chip,
         regexp_extract(path, '^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$', 4) AS expnum
  FROM archive_files
)
SELECT obs, night, expnum, list_sort(list(DISTINCT chip)) AS chips_present FROM c
WHERE chip <> '' AND prefix = CASE obs WHEN 'lco' THEN 'asR' WHEN 'apo' THEN 'apR' WHEN 'apo1m' THEN 'apR' END
GROUP BY ALL HAVING count(DISTINCT chip) < 3
