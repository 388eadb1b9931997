-- Plate-era roll-up: one row per object frame, last frame of each night left out.
WITH f AS (
  SELECT DISTINCT ON (obs, night, indx) obs, night, indx, header,
         'plPlugMapM-' || header['NAME'] AS plugid
  FROM plate_frames WHERE contains(header['IMAGETYP'], 'object')
),
holes AS (
  SELECT DISTINCT ON (plugid, fiberId) plugid, fiberId - 1 AS slot, ra, dec, mag
  FROM plugmap WHERE holeType = 'GUIDE'
),
p AS (
  SELECT q.*, f.plugid,
         q.enabled AND q.gprobebits = 0 AND q.dx::VARCHAR NOT IN ('nan', '-nan') AS use_rms,
         q.enabled AND q.gprobebits = 0 AND q.focusOffset = 0 AND q.fwhm::VARCHAR NOT IN ('nan', '-nan') AS use_seeing,
         CASE WHEN h.mag IS NOT NULL THEN h.mag[3] - q.mag END AS zero
  FROM (SELECT DISTINCT ON (obs, night, indx, slot) * FROM probes) q
  JOIN f USING (obs, night, indx)
  LEFT JOIN holes h ON h.plugid = f.plugid AND h.slot = q.slot
),
a AS (
  SELECT obs, night, indx,
         count(*) FILTER (WHERE use_rms) AS n_rms,
         avg(CAST(dx AS DOUBLE) * dx + CAST(dy AS DOUBLE) * dy) FILTER (WHERE use_rms) AS ms,
         median(CAST(fwhm AS DOUBLE)) FILTER (WHERE use_seeing) AS fmed,
         avg(CAST(fwhm AS DOUBLE)) FILTER (WHERE use_seeing) AS fmean,
         list({'slot': slot, 'xFocal': xFocal, 'yFocal': yFocal, 'focusOffset': focusOffset, 'xstar': xstar,
               'ystar': ystar, 'xCenter': xCenter, 'yCenter': yCenter, 'dx': dx, 'dy': dy, 'dRA': dRA,
               'dDec': dDec, 'fwhm': fwhm, 'flux': flux, 'mag': mag, 'sky': sky, 'skymag': skymag,
               'zero': zero}) AS lst
  FROM p GROUP BY ALL
),
hp AS (
  SELECT f.obs, f.night, f.indx, list({'slot': h.slot, 'ra': h.ra, 'dec': h.dec}) AS hl
  FROM f JOIN holes h USING (plugid) GROUP BY ALL
),
last AS (SELECT obs, night, max(indx) AS indx FROM f GROUP BY ALL)
SELECT f.obs, f.night, f.indx, trim(f.header['DATE-OBS']) AS date_obs,
  coalesce(epoch(TRY_CAST(trim(f.header['DATE-OBS']) AS TIMESTAMP)) / 86400.0 + 40587.0, 0.0) AS mjd,
  TRY_CAST(trim(f.header['CARTID']) AS INTEGER) AS cartid,
  CAST(CASE WHEN coalesce(a.n_rms, 0) = 0 OR TRY_CAST(trim(f.header['PLATSCAL']) AS DOUBLE) IS NULL THEN 0.0
            ELSE sqrt(a.ms) * 3600.0 / TRY_CAST(trim(f.header['PLATSCAL']) AS DOUBLE) END AS FLOAT) AS gdrms,
  CAST(TRY_CAST(trim(f.header['SEEING']) AS DOUBLE) AS FLOAT) AS seeing,
  CAST(coalesce(a.fmed, 0) AS FLOAT) AS fwhm_median, CAST(coalesce(a.fmean, 0) AS FLOAT) AS fwhm_mean,
  CAST(coalesce(TRY_CAST(trim(f.header['AIRMASS']) AS DOUBLE), TRY_CAST(trim(f.header['ARMASS']) AS DOUBLE), -1.0) AS FLOAT) AS airmass,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(hp.hl, lambda e: e.slot = s)[1].ra, 0) AS DOUBLE)) AS ra,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(hp.hl, lambda e: e.slot = s)[1].dec, 0) AS DOUBLE)) AS dec,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].zero, 0) AS FLOAT)) AS zero,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].xFocal, 0) AS FLOAT)) AS xFocal,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].yFocal, 0) AS FLOAT)) AS yFocal,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].focusOffset, 0) AS FLOAT)) AS focusOffset,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].xstar, 0) AS FLOAT)) AS xstar,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].ystar, 0) AS FLOAT)) AS ystar,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].xCenter, 0) AS FLOAT)) AS xCenter,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].yCenter, 0) AS FLOAT)) AS yCenter,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].dx, 0) AS FLOAT)) AS dx,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].dy, 0) AS FLOAT)) AS dy,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].dRA, 0) AS FLOAT)) AS dRA,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].dDec, 0) AS FLOAT)) AS dDec,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].fwhm, 0) AS FLOAT)) AS fwhm,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].flux, 0) AS FLOAT)) AS flux,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].mag, 0) AS FLOAT)) AS mag,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].sky, 0) AS FLOAT)) AS sky,
  list_transform(range(17), lambda s: CAST(coalesce(list_filter(a.lst, lambda e: e.slot = s)[1].skymag, 0) AS FLOAT)) AS skymag
FROM f LEFT JOIN a USING (obs, night, indx) LEFT JOIN hp USING (obs, night, indx)
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.obs = f.obs AND l.night = f.night AND l.indx = f.indx)
