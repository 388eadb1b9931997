WITH cam AS (SELECT DISTINCT ON (obs, night, indx, camera) * FROM camera_frames),
kv AS (SELECT obs, night, indx, camera, upper(unnest(map_keys(header))) AS k, unnest(map_values(header)) AS v FROM cam),
f AS (SELECT obs, night, indx, camera, TRY_CAST(trim(max(v)) AS DOUBLE) AS fwhm FROM kv WHERE k = 'FWHM' GROUP BY ALL)
SELECT obs, night, camera, count(*) AS n, median(fwhm) AS median_fwhm
FROM f WHERE isfinite(fwhm) AND fwhm > 0 GROUP BY ALL
