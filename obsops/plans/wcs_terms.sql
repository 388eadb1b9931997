-- WCS terms of every camera image that has a solution.
WITH cam AS (SELECT DISTINCT ON (obs, night, indx, camera) * FROM camera_frames WHERE wcs IS NOT NULL),
kv AS (SELECT obs, night, indx, camera, upper(unnest(map_keys(wcs))) AS k, unnest(map_values(wcs)) AS v FROM cam)
SELECT obs, night, indx, camera,
  TRY_CAST(trim(max(v) FILTER (WHERE k = 'CRPIX1')) AS DOUBLE) AS crpix1,
  TRY_CAST(trim(max(v) FILTER (WHERE k = 'CRPIX2')) AS DOUBLE) AS crpix2,
  TRY_CAST(trim(max(v) FILTER (WHERE k = 'CRVAL1')) AS DOUBLE) AS crval1,
  TRY_CAST(trim(max(v) FILTER (WHERE k = 'CRVAL2')) AS DOUBLE) AS crval2,
  TRY_CAST(trim(max(v) FILTER (WHERE k = 'CD1_1')) AS DOUBLE) AS cd11,
  TRY_CAST(trim(max(v) FILTER (WHERE k = 'CD1_2')) AS DOUBLE) AS cd12,
  TRY_CAST(trim(max(v) FILTER (WHERE k = 'CD2_1')) AS DOUBLE) AS cd21,
  TRY_CAST(trim(max(v) FILTER (WHERE k = 'CD2_2')) AS DOUBLE) AS cd22
FROM kv GROUP BY ALL
