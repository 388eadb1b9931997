-- uses: header_fix_state
SELECT obs, night, exposure_id, fileroot, lower(trim(header['QUALITY'])) AS quality,
       coalesce(applied['QUALITY'] IS NOT NULL, false) AS fixed
FROM header_fix_state WHERE lower(trim(header['QUALITY'])) IN ('bad', 'test')
