-- One row per guide frame merged from its camera headers; each night's last frame left out.
WITH cam AS (
  SELECT DISTINCT ON (obs, night, indx, camera) obs, night, indx, camera, header FROM camera_frames
),
kv AS (
  SELECT obs, night, indx, camera, upper(unnest(map_keys(header))) AS k, unnest(map_values(header)) AS v FROM cam
),
c AS (
  SELECT obs, night, indx, camera,
    max(v) FILTER (WHERE k = 'DATE-OBS') AS c_date, max(v) FILTER (WHERE k = 'RMS') AS c_rms,
    max(v) FILTER (WHERE k = 'RA') AS c_ra, max(v) FILTER (WHERE k = 'DEC') AS c_dec,
    max(v) FILTER (WHERE k = 'AZ') AS c_az, max(v) FILTER (WHERE k = 'ALT') AS c_alt,
    max(v) FILTER (WHERE k = 'IPA') AS c_ipa, max(v) FILTER (WHERE k = 'FOCUS') AS c_focus,
    max(v) FILTER (WHERE k = 'DELTARA') AS c_dra, max(v) FILTER (WHERE k = 'DELTADEC') AS c_ddec,
    max(v) FILTER (WHERE k = 'DELTAROT') AS c_drot, max(v) FILTER (WHERE k = 'DELTASCL') AS c_dscl,
    max(v) FILTER (WHERE k = 'CORR_RA') AS c_cra, max(v) FILTER (WHERE k = 'CORR_DEC') AS c_cdec,
    max(v) FILTER (WHERE k = 'CORR_ROT') AS c_crot, max(v) FILTER (WHERE k = 'CORR_SCL') AS c_cscl,
    max(v) FILTER (WHERE k = 'FWHM') AS c_fwhm
  FROM kv GROUP BY ALL
),
s AS (
  SELECT *, CASE WHEN c_date IS NULL THEN 0 WHEN c_rms IS NULL THEN 1 WHEN c_ra IS NULL THEN 2
    WHEN c_dec IS NULL THEN 3 WHEN c_ipa IS NULL THEN 4 WHEN c_focus IS NULL THEN 5
    WHEN c_dra IS NULL THEN 6 WHEN c_ddec IS NULL THEN 7 WHEN c_drot IS NULL THEN 8
    WHEN c_dscl IS NULL THEN 9 WHEN c_cra IS NULL THEN 10 WHEN c_cdec IS NULL THEN 11
    WHEN c_crot IS NULL THEN 12 WHEN c_cscl IS NULL THEN 13 WHEN c_fwhm IS NULL THEN 14 ELSE 15 END AS stop
  FROM c
),
dets AS (
  SELECT obs, night, indx, camera, count(DISTINCT row_no) AS n FROM detections GROUP BY ALL
),
m AS (
  SELECT s.obs, s.night, s.indx,
    arg_max_null(trim(c_date), camera) FILTER (WHERE stop > 0) AS date_obs,
    arg_max_null(TRY_CAST(trim(c_rms) AS DOUBLE), camera) FILTER (WHERE stop > 1) AS gdrms,
    arg_max_null(TRY_CAST(trim(c_ra) AS DOUBLE), camera) FILTER (WHERE stop > 2) AS ra,
    arg_max_null(TRY_CAST(trim(c_dec) AS DOUBLE), camera) FILTER (WHERE stop > 3) AS dec,
    arg_max_null(CASE WHEN c_az IS NULL OR c_alt IS NULL THEN 'nan'::DOUBLE ELSE TRY_CAST(trim(c_az) AS DOUBLE) END, camera) FILTER (WHERE stop >= 4) AS az,
    arg_max_null(CASE WHEN c_az IS NULL OR c_alt IS NULL THEN 'nan'::DOUBLE ELSE TRY_CAST(trim(c_alt) AS DOUBLE) END, camera) FILTER (WHERE stop >= 4) AS alt,
    arg_max_null(TRY_CAST(trim(c_ipa) AS DOUBLE), camera) FILTER (WHERE stop > 4) AS ipa,
    arg_max_null(TRY_CAST(trim(c_focus) AS DOUBLE), camera) FILTER (WHERE stop > 5) AS focus,
    arg_max_null(TRY_CAST(trim(c_dra) AS DOUBLE), camera) FILTER (WHERE stop > 6) AS dRA,
    arg_max_null(TRY_CAST(trim(c_ddec) AS DOUBLE), camera) FILTER (WHERE stop > 7) AS dDec,
    arg_max_null(TRY_CAST(trim(c_drot) AS DOUBLE), camera) FILTER (WHERE stop > 8) AS dRot,
    arg_max_null(TRY_CAST(trim(c_dscl) AS DOUBLE), camera) FILTER (WHERE stop > 9) AS dScale,
    arg_max_null(TRY_CAST(trim(c_cra) AS DOUBLE), camera) FILTER (WHERE stop > 10) AS corrRA,
    arg_max_null(TRY_CAST(trim(c_cdec) AS DOUBLE), camera) FILTER (WHERE stop > 11) AS corrDec,
    arg_max_null(TRY_CAST(trim(c_crot) AS DOUBLE), camera) FILTER (WHERE stop > 12) AS corrRot,
    arg_max_null(TRY_CAST(trim(c_cscl) AS DOUBLE), camera) FILTER (WHERE stop > 13) AS corrScale,
    list_value(
      max(CASE WHEN camera = 1 AND stop = 15 THEN coalesce(d.n, 0) END),
      max(CASE WHEN camera = 2 AND stop = 15 THEN coalesce(d.n, 0) END),
      max(CASE WHEN camera = 3 AND stop = 15 THEN coalesce(d.n, 0) END),
      max(CASE WHEN camera = 4 AND stop = 15 THEN coalesce(d.n, 0) END),
      max(CASE WHEN camera = 5 AND stop = 15 THEN coalesce(d.n, 0) END),
      max(CASE WHEN camera = 6 AND stop = 15 THEN coalesce(d.n, 0) END)) AS nst,
    list_value(
      max(CASE WHEN camera = 1 AND stop > 14 THEN TRY_CAST(trim(c_fwhm) AS DOUBLE) END),
      max(CASE WHEN camera = 2 AND stop > 14 THEN TRY_CAST(trim(c_fwhm) AS DOUBLE) END),
      max(CASE WHEN camera = 3 AND stop > 14 THEN TRY_CAST(trim(c_fwhm) AS DOUBLE) END),
      max(CASE WHEN camera = 4 AND stop > 14 THEN TRY_CAST(trim(c_fwhm) AS DOUBLE) END),
      max(CASE WHEN camera = 5 AND stop > 14 THEN TRY_CAST(trim(c_fwhm) AS DOUBLE) END),
      max(CASE WHEN camera = 6 AND stop > 14 THEN TRY_CAST(trim(c_fwhm) AS DOUBLE) END)) AS fw
  FROM s LEFT JOIN dets d USING (obs, night, indx, camera)
  GROUP BY s.obs, s.night, s.indx
),
frames AS (SELECT DISTINCT obs, night, indx FROM cam),
last AS (SELECT obs, night, max(indx) AS indx FROM frames GROUP BY ALL)
SELECT f.obs, f.night, f.indx, m.date_obs,
  coalesce(epoch(TRY_CAST(m.date_obs AS TIMESTAMP)) / 86400.0 + 40587.0, 0.0) AS mjd,
  coalesce(ra, 0.0) AS ra, coalesce(dec, 0.0) AS dec, coalesce(az, 0.0) AS az, coalesce(alt, 0.0) AS alt,
  coalesce(ipa, 0.0) AS ipa, coalesce(focus, 0.0) AS focus,
  CAST(coalesce(gdrms, 0) AS FLOAT) AS gdrms, CAST(coalesce(dRA, 0) AS FLOAT) AS dRA,
  CAST(coalesce(dDec, 0) AS FLOAT) AS dDec, CAST(coalesce(dRot, 0) AS FLOAT) AS dRot,
  CAST(coalesce(dScale, 0) AS FLOAT) AS dScale, CAST(coalesce(corrRA, 0) AS FLOAT) AS corrRA,
  CAST(coalesce(corrDec, 0) AS FLOAT) AS corrDec, CAST(coalesce(corrRot, 0) AS FLOAT) AS corrRot,
  CAST(coalesce(corrScale, 0) AS FLOAT) AS corrScale,
  list_transform(coalesce(nst, [NULL, NULL, NULL, NULL, NULL, NULL]), lambda x: CAST(coalesce(x, 0) AS INTEGER)) AS nstars,
  list_transform(coalesce(fw, [NULL, NULL, NULL, NULL, NULL, NULL]), lambda x: CAST(coalesce(x, 0) AS FLOAT)) AS fwhm
FROM frames f LEFT JOIN m USING (obs, night, indx)
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.obs = f.obs AND l.night = f.night AND l.indx = f.indx)
