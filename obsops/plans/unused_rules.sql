-- uses: clean_rules, rule_matches
SELECT r.obs, r.night, r.row_no, r.fileroot, r.keyword, r.value FROM clean_rules r
WHERE NOT EXISTS (SELECT 1 FROM rule_matches m WHERE m.obs = r.obs AND m.night = r.night AND m.row_no = r.row_no)
