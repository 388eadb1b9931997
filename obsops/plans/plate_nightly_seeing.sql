-- uses: plate_rollup
SELECT obs, night, count(*) AS n_frames,
  median(CAST(gdrms AS DOUBLE)) FILTER (WHERE gdrms > 0 AND NOT isnan(gdrms)) AS median_gdrms,
  median(CAST(fwhm_median AS DOUBLE)) FILTER (WHERE fwhm_median > 0) AS median_fwhm,
  median(CAST(airmass AS DOUBLE)) FILTER (WHERE airmass > 0) AS median_airmass
FROM plate_rollup GROUP BY ALL
