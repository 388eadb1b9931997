-- uses: removable_exposures
SELECT obs, night, expnum, kind, path FROM (
  SELECT obs, night, expnum, 'archive' AS kind, '/data/apogee/archive/' || night || '/' || prefix || '-' || c || '-' || expnum || '.apz' AS path
  FROM removable_exposures, (VALUES ('a'), ('b'), ('c')) t(c)
  UNION ALL SELECT obs, night, expnum, 'raw', '/data/apogee/raw/' || night || '/' || prefix || 'aw-' || expnum || '-???.fits' FROM removable_exposures
  UNION ALL SELECT obs, night, expnum, 'utr', '/data/apogee/utr_cdr/' || night || '/' || prefix || 'aw-' || expnum || '.fits' FROM removable_exposures
  UNION ALL SELECT obs, night, expnum, 'ics', '/data/' || substr(expnum, 1, 4) || '/' || prefix || 'aw-' || expnum || '-???.fits' FROM removable_exposures
  UNION ALL SELECT obs, night, expnum, 'ics', '/summary/' || substr(expnum, 1, 4) || '/' || prefix || 'aw-' || expnum || '.fits' FROM removable_exposures
)
