-- uses: calibrated_series
SELECT obs, quantity, max(mjd) AS mjd, arg_max(cal, mjd) AS cal FROM calibrated_series GROUP BY ALL
