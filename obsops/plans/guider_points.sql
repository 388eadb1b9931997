-- uses: camera_rollup
SELECT obs, night, indx, mjd, gdrms, dRA, dDec, dScale,
       CAST((list_sort(fwhm)[3] + list_sort(fwhm)[4]) / 2.0 AS FLOAT) AS fwhm_median
FROM camera_rollup
