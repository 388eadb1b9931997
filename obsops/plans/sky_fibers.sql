-- Sky-enriched rows of every pending summary file, by brute-force distance test.
-- uses: pending_files
WITH files AS (
  SELECT p.configuration_id, p.flavour,
         2000.0 + (TRY_CAST(trim(h.header['epoch']) AS DOUBLE) - 2451545.0) / 365.25 AS epoch
  FROM pending_files p JOIN summary_headers h USING (path)
),
fib AS (
  SELECT f.*, e.epoch FROM (SELECT DISTINCT ON (configuration_id, flavour, positionerId, fiberType) * FROM fibermap) f
  JOIN files e USING (configuration_id, flavour)
),
cand AS (
  SELECT *, true AS is_cand FROM fib
  WHERE epoch IS NOT NULL AND assigned = 0 AND on_target = 0 AND fiberType = 'APOGEE' AND fiberId > 0
    AND ra >= 0 AND dec > -999 AND ra::VARCHAR NOT IN ('nan', '-nan') AND dec::VARCHAR NOT IN ('nan', '-nan')
),
stars AS (
  SELECT ra AS sra, dec AS sdec, coalesce(pmra, 0) AS pmra, coalesce(pmdec, 0) AS pmdec, ref_epoch
  FROM star_catalog WHERE catalogue IN ('gaia_dr3_source', 'twomass_psc', 'tycho2', 'twomass_xsc')
),
moved AS (
  SELECT c.configuration_id, c.flavour, c.positionerId, c.fiberType, c.ra, c.dec,
         s.sra + s.pmra * (1.0 / 3.6e6) * (c.epoch - s.ref_epoch) / cos(radians(s.sdec)) AS mra,
         s.sdec + s.pmdec * (1.0 / 3.6e6) * (c.epoch - s.ref_epoch) AS mdec
  FROM cand c, stars s
),
blocked AS (
  SELECT DISTINCT configuration_id, flavour, positionerId, fiberType, true AS is_blocked FROM moved
  WHERE degrees(2 * asin(sqrt(least(1.0,
          sin(radians(mdec - dec) / 2) ^ 2 + cos(radians(dec)) * cos(radians(mdec)) * sin(radians(mra - ra) / 2) ^ 2))))
        <= 3.0 / 3600.0
),
flag AS (
  SELECT f.*,
         CASE WHEN c.is_cand THEN b.is_blocked IS NULL END AS sky_valid
  FROM fib f
  LEFT JOIN (SELECT configuration_id, flavour, positionerId, fiberType, is_cand FROM cand) c
    USING (configuration_id, flavour, positionerId, fiberType)
  LEFT JOIN blocked b USING (configuration_id, flavour, positionerId, fiberType)
)
SELECT obs, configuration_id, flavour || 'S' AS flavour, positionerId, fiberType, fiberId, assigned, on_target,
       ra, dec,
       CASE WHEN sky_valid THEN 'ops_sky_apogee_best_unassigned' ELSE firstcarton END AS firstcarton,
       CASE WHEN sky_valid THEN 'ops_sky' ELSE program END AS program,
       CASE WHEN sky_valid THEN 'sky_apogee' ELSE category END AS category,
       sky_valid
FROM flag
