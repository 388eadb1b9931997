-- Complete exposures (chips a, b, c) whose night directory's age is inside the site window,
-- measured from the listing's own time (its latest file or directory time).
WITH f AS (SELECT DISTINCT ON (path) * FROM archive_files),
snap AS (SELECT greatest(max(mtime), max(dir_mtime)) AS t FROM f),
c AS (
  SELECT obs, path, size_bytes, dir_mtime,
         regexp_extract(path, '^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$', 1) AS night,
         regexp_extract(path, '^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$', 2) AS prefix,
         regexp_extract(path, '^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$', 3) AS chip,
         regexp_extract(path, '^.*/([^/]+)/(apR|asR)-([abc])-([^/]+)\.apz$', 4) AS expnum
  FROM f
),
w AS (
  SELECT c.*, (epoch_us(snap.t) - epoch_us(c.dir_mtime)) / 86400e6 AS age FROM c, snap
  WHERE chip <> '' AND prefix = CASE obs WHEN 'lco' THEN 'asR' WHEN 'apo' THEN 'apR' WHEN 'apo1m' THEN 'apR' END
)
SELECT obs, night, prefix, expnum, sum(size_bytes) AS bytes FROM w
WHERE age > CASE obs WHEN 'lco' THEN 25 ELSE 30 END AND age < 90
GROUP BY ALL HAVING count(DISTINCT chip) = 3
