-- Every (exposure, rule) pair where the rule's site, night and full pattern match.
-- uses: clean_rules
SELECT e.exposure_id, r.obs, r.night, r.row_no, r.keyword, r.value
FROM (SELECT DISTINCT ON (exposure_id) * FROM exposures) e
JOIN clean_rules r ON r.obs = e.obs AND r.night = e.night
WHERE regexp_full_match(e.fileroot, replace(regexp_replace(r.fileroot, '([.^$*+()\[\]{}|\\])', '\\\1', 'g'), '?', '.'))
