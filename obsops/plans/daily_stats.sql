-- uses: calibrated_series
SELECT obs, quantity, CAST(floor(mjd) AS INTEGER) AS day, count(*) AS n,
       count(*) FILTER (WHERE isnan(cal)) AS n_nan,
       min(cal) FILTER (WHERE NOT isnan(cal)) AS min_cal,
       max(cal) FILTER (WHERE NOT isnan(cal)) AS max_cal,
       avg(cal) FILTER (WHERE NOT isnan(cal)) AS mean_cal
FROM calibrated_series GROUP BY ALL
