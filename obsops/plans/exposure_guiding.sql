-- uses: guider_points, exposure_frames
-- Per exposure: frames used, whether inside, median/max guide RMS and median seeing.
SELECT f.exposure_id, f.obs, f.night, count(*) AS n_frames, bool_and(f.inside) AS inside,
       median(CASE WHEN NOT isnan(g.gdrms) AND g.gdrms <> 0 THEN CAST(g.gdrms AS DOUBLE) END) AS median_gdrms,
       max(CASE WHEN NOT isnan(g.gdrms) AND g.gdrms <> 0 THEN CAST(g.gdrms AS DOUBLE) END) AS max_gdrms,
       median(CASE WHEN g.fwhm_median > 0 THEN CAST(g.fwhm_median AS DOUBLE) END) AS median_fwhm
FROM exposure_frames f JOIN guider_points g ON g.obs = f.obs AND g.night = f.night AND g.indx = f.indx
GROUP BY f.exposure_id, f.obs, f.night
