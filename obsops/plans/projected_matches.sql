-- Detections on the sky by their image's TAN WCS, matched to the nearest Gaia star within 3 arcsec.
-- uses: wcs_terms
WITH d AS (
  SELECT DISTINCT ON (obs, night, indx, camera, row_no) obs, night, indx, camera, row_no, x, y, flux FROM detections
),
inter AS (
  SELECT d.*, radians(w.cd11 * (x + 1 - w.crpix1) + w.cd12 * (y + 1 - w.crpix2)) AS xi,
         radians(w.cd21 * (x + 1 - w.crpix1) + w.cd22 * (y + 1 - w.crpix2)) AS eta,
         radians(w.crval1) AS a0, radians(w.crval2) AS d0
  FROM d JOIN wcs_terms w USING (obs, night, indx, camera)
),
sky AS (
  SELECT obs, night, indx, camera, row_no, flux,
         (degrees(a0 + atan2(xi, cos(d0) - eta * sin(d0))) % 360.0 + 360.0) % 360.0 AS ra,
         degrees(atan2(sin(d0) + eta * cos(d0), sqrt(xi * xi + (cos(d0) - eta * sin(d0)) ^ 2))) AS dec
  FROM inter
),
stars AS (SELECT DISTINCT ON (source_id) source_id, ra AS sra, dec AS sdec FROM star_catalog WHERE catalogue = 'gaia_dr3_source'),
pairs AS (
  SELECT k.*, s.source_id,
         degrees(2 * asin(sqrt(least(1.0, sin(radians(s.sdec - k.dec) / 2) ^ 2
           + cos(radians(k.dec)) * cos(radians(s.sdec)) * sin(radians(s.sra - k.ra) / 2) ^ 2)))) AS sep
  FROM sky k JOIN stars s ON abs(s.sdec - k.dec) <= 3.0 / 3600.0
)
SELECT obs, night, indx, camera, row_no, any_value(ra) AS ra, any_value(dec) AS dec,
       arg_min(source_id, (sep, source_id)) AS source_id, min(sep) * 3600.0 AS sep_arcsec,
       CASE WHEN any_value(flux) > 0 THEN -2.5 * log10(any_value(flux)) END AS inst_mag
FROM pairs WHERE sep <= 3.0 / 3600.0 GROUP BY obs, night, indx, camera, row_no
