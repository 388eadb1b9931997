-- uses: pending_files, sky_fibers
SELECT s.obs, s.configuration_id, s.flavour,
       count(*) FILTER (WHERE assigned = 0 AND on_target = 0 AND fiberType = 'APOGEE' AND fiberId > 0
                        AND ra >= 0 AND dec > -999 AND ra::VARCHAR NOT IN ('nan', '-nan') AND dec::VARCHAR NOT IN ('nan', '-nan')) AS n_candidates,
       count(*) FILTER (WHERE sky_valid) AS n_valid,
       any_value(TRY_CAST(trim(h.header['epoch']) AS DOUBLE) IS NULL) AS no_epoch
FROM sky_fibers s
JOIN pending_files p ON p.configuration_id = s.configuration_id AND p.flavour || 'S' = s.flavour
JOIN summary_headers h ON h.path = p.path
GROUP BY s.obs, s.configuration_id, s.flavour
