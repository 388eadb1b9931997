-- uses: wcs_terms
WITH stars AS (
  SELECT DISTINCT ON (source_id) source_id, ra, dec, phot_g_mean_mag FROM star_catalog
  WHERE catalogue = 'gaia_dr3_source' AND phot_g_mean_mag IS NOT NULL
),
p AS (
  SELECT w.obs, w.night, w.indx, w.camera, s.source_id, s.phot_g_mean_mag,
         degrees(2 * asin(sqrt(least(1.0, sin(radians(s.dec - w.crval2) / 2) ^ 2
           + cos(radians(w.crval2)) * cos(radians(s.dec)) * sin(radians(s.ra - w.crval1) / 2) ^ 2)))) AS sep
  FROM wcs_terms w, stars s
  WHERE abs(s.dec - w.crval2) <= 0.1
)
SELECT obs, night, indx, camera, source_id, sep * 3600.0 AS sep_arcsec, phot_g_mean_mag FROM p WHERE sep <= 0.1
