-- Per night and camera: focus range, first/last focus, focus drift per hour
-- and the focus-FWHM correlation, from each camera row's own header cards.
WITH cam AS (SELECT DISTINCT ON (obs, night, indx, camera) * FROM camera_frames),
kv AS (
  SELECT obs, night, indx, camera, upper(unnest(map_keys(header))) AS k,
         unnest(map_values(header)) AS v
  FROM cam
),
cards AS (
  SELECT obs, night, indx, camera,
         TRY_CAST(trim(max(v) FILTER (WHERE k = 'FOCUS')) AS DOUBLE) AS focus,
         TRY_CAST(trim(max(v) FILTER (WHERE k = 'FWHM')) AS DOUBLE) AS fwhm,
         max(v) FILTER (WHERE k = 'DATE-OBS') AS date_obs
  FROM kv GROUP BY ALL
),
r AS (
  SELECT obs, night, camera, indx, focus,
         (epoch(TRY_CAST(trim(date_obs) AS TIMESTAMP)) / 86400.0 + 40587.0 - night) * 24.0 AS hour,
         CASE WHEN isfinite(fwhm) AND fwhm > 0 THEN fwhm END AS fwhm
  FROM cards
  WHERE isfinite(focus) AND TRY_CAST(trim(date_obs) AS TIMESTAMP) IS NOT NULL
)
SELECT obs, night, camera, count(*) AS n_frames,
       arg_min(focus, (hour, indx)) AS focus_first,
       arg_max(focus, (hour, indx)) AS focus_last,
       min(focus) AS focus_min, max(focus) AS focus_max,
       CASE WHEN min(hour) < max(hour) THEN regr_slope(focus, hour) END AS focus_drift_per_hour,
       count(fwhm) AS n_fwhm, avg(fwhm) AS mean_fwhm,
       CASE WHEN min(focus) FILTER (WHERE fwhm IS NOT NULL) < max(focus) FILTER (WHERE fwhm IS NOT NULL)
             AND min(fwhm) < max(fwhm)
            THEN corr(focus, fwhm) END AS focus_fwhm_corr
FROM r GROUP BY ALL
