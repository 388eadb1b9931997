-- Plain and F summary files with no S / FS file of the same configuration.
SELECT h.path, h.obs, h.configuration_id, h.flavour,
       regexp_replace(h.path, '(confSummary[A-Z]*)-([0-9]+\.par)$', '\1S-\2') AS out_path
FROM (SELECT DISTINCT ON (path) * FROM summary_headers) h
WHERE h.flavour IN ('', 'F')
  AND NOT EXISTS (SELECT 1 FROM summary_headers s
                  WHERE s.configuration_id = h.configuration_id AND s.flavour = h.flavour || 'S')
