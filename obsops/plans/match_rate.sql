-- uses: wcs_terms, projected_matches
WITH n AS (
  SELECT d.obs, d.night, d.indx, d.camera, count(DISTINCT d.row_no) AS n_det
  FROM detections d JOIN wcs_terms w USING (obs, night, indx, camera) GROUP BY ALL
),
m AS (SELECT obs, night, indx, camera, count(*) AS n_matched FROM projected_matches GROUP BY ALL)
SELECT n.obs, n.night, n.indx, n.camera, n.n_det, coalesce(m.n_matched, 0) AS n_matched,
       coalesce(m.n_matched, 0) / n.n_det AS rate
FROM n LEFT JOIN m USING (obs, night, indx, camera)
