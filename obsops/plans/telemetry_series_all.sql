-- uses: calibrated_series, telemetry_panels
SELECT p.obs, p.panel, p.quantity, s.mjd, s.cal, p.panel = 'Vacuum' AS log_scale
FROM telemetry_panels p LEFT JOIN calibrated_series s ON s.obs = p.obs AND s.quantity = p.quantity
