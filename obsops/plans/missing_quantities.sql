-- uses: calibrated_series, telemetry_panels
WITH pts AS (SELECT DISTINCT obs, quantity, CAST(floor(mjd) AS INTEGER) AS day FROM calibrated_series),
days AS (SELECT DISTINCT obs, day FROM pts)
SELECT d.obs, d.day, p.quantity
FROM days d JOIN (SELECT DISTINCT obs, quantity FROM telemetry_panels) p ON p.obs = d.obs
WHERE NOT EXISTS (SELECT 1 FROM pts x WHERE x.obs = d.obs AND x.day = d.day AND x.quantity = p.quantity)
