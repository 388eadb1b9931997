WITH f AS (SELECT DISTINCT obs, night, indx FROM plate_frames WHERE contains(header['IMAGETYP'], 'object'))
SELECT q.obs, q.night, q.slot, count(*) AS n,
  count(*) FILTER (WHERE enabled AND gprobebits = 0 AND dx::VARCHAR NOT IN ('nan', '-nan')) AS n_rms,
  count(*) FILTER (WHERE enabled AND gprobebits = 0 AND focusOffset = 0 AND fwhm::VARCHAR NOT IN ('nan', '-nan')) AS n_seeing
FROM (SELECT DISTINCT ON (obs, night, indx, slot) * FROM probes) q JOIN f USING (obs, night, indx)
GROUP BY ALL
