WITH cam AS (SELECT DISTINCT ON (obs, night, indx, camera) * FROM camera_frames),
nights AS (SELECT obs, night, count(DISTINCT indx) AS n_frames FROM cam GROUP BY ALL),
grid AS (SELECT obs, night, n_frames, unnest(range(1, 7)) AS camera FROM nights),
stars AS (SELECT DISTINCT obs, night, indx, camera FROM detections),
per AS (
  SELECT c.obs, c.night, c.camera, count(*) AS n_present, count(*) FILTER (WHERE c.wcs IS NOT NULL) AS n_wcs,
         count(s.indx) AS n_with_stars
  FROM cam c LEFT JOIN stars s USING (obs, night, indx, camera) GROUP BY ALL
)
SELECT g.obs, g.night, CAST(g.camera AS INTEGER) AS camera, g.n_frames,
       coalesce(p.n_present, 0) AS n_present, coalesce(p.n_wcs, 0) AS n_wcs, coalesce(p.n_with_stars, 0) AS n_with_stars
FROM grid g LEFT JOIN per p ON p.obs = g.obs AND p.night = g.night AND p.camera = g.camera
