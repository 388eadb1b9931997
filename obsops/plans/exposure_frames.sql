-- uses: camera_rollup
WITH e AS (
  SELECT DISTINCT ON (exposure_id) exposure_id, obs, night, mjd_obs, mjd_obs + exptime / 86400.0 AS mjd_end
  FROM exposures WHERE exptime > 0
),
inside AS (
  SELECT e.exposure_id, e.obs, e.night, r.indx, true AS inside, (r.mjd - e.mjd_obs) * 86400.0 AS dt_seconds
  FROM e JOIN camera_rollup r ON r.obs = e.obs AND r.night = e.night AND r.mjd > e.mjd_obs AND r.mjd < e.mjd_end
),
near AS (
  SELECT e.exposure_id, e.obs, e.night,
         arg_min(r.indx, (abs(r.mjd - e.mjd_obs), r.indx)) AS indx,
         arg_min((r.mjd - e.mjd_obs) * 86400.0, (abs(r.mjd - e.mjd_obs), r.indx)) AS dt_seconds
  FROM e JOIN camera_rollup r ON r.obs = e.obs AND r.night = e.night
  WHERE e.exposure_id NOT IN (SELECT exposure_id FROM inside)
  GROUP BY ALL
)
SELECT * FROM inside
UNION ALL
SELECT exposure_id, obs, night, indx, false AS inside, dt_seconds FROM near
