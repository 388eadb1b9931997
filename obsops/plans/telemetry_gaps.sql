-- Per site and quantity, each stretch of more than one hour between
-- consecutive readings of the calibrated series.
-- uses: calibrated_series
SELECT obs, quantity, gap_start, mjd AS gap_end, (mjd - gap_start) * 24.0 AS gap_hours
FROM (
  SELECT obs, quantity, mjd,
         lag(mjd) OVER (PARTITION BY obs, quantity ORDER BY mjd) AS gap_start
  FROM calibrated_series
)
WHERE (mjd - gap_start) * 24.0 > 1.0
