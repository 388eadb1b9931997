-- uses: rule_matches
WITH chosen AS (
  SELECT exposure_id, keyword, arg_max(value, row_no) AS value FROM rule_matches GROUP BY ALL
),
fix AS (SELECT exposure_id, map_from_entries(list((keyword, value))) AS fix, count(*) AS n FROM chosen GROUP BY ALL),
e AS (SELECT DISTINCT ON (exposure_id) * FROM exposures),
kv AS (
  SELECT e.exposure_id, unnest(map_keys(e.header)) AS k, unnest(map_values(e.header)) AS v FROM e
),
kept AS (
  SELECT kv.exposure_id, kv.k, kv.v FROM kv LEFT JOIN chosen c ON c.exposure_id = kv.exposure_id AND c.keyword = kv.k
  WHERE c.keyword IS NULL
  UNION ALL SELECT exposure_id, keyword, value FROM chosen
),
merged AS (SELECT exposure_id, map_from_entries(list((k, v))) AS header FROM kept GROUP BY ALL)
SELECT e.obs, e.night, e.exposure_id, e.fileroot, coalesce(m.header, MAP {}) AS header,
       CAST(coalesce(f.n, 0) AS INTEGER) AS n_fixes, f.fix AS applied
FROM e LEFT JOIN merged m USING (exposure_id) LEFT JOIN fix f USING (exposure_id)
