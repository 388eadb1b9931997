WITH lines AS (
  SELECT path, line_no, lower(trim(any_value(obs))) AS obs, count(*) AS copies,
         any_value(regexp_extract_all(line, '[^ \t]+')) AS f
  FROM telemetry_lines GROUP BY path, line_no
),
pats(obs, pattern) AS (VALUES
  ('apo', 'E2A0820-1'), ('apo', 'TPG261-Vacuum'), ('apo', 'VacPressure'), ('apo', 'CCPressure'),
  ('apo', 'E1BEE20_1-1'), ('apo', 'E1BEE20_1-2'), ('apo', 'E1BEE20_0-3'), ('apo', 'LS340-TempA'),
  ('apo', 'LS340-TempB'), ('apo', 'LS340-TempC'), ('apo', '0_0-0'), ('apo', '0_1-0'), ('apo', '0_2-0'),
  ('apo', '0_2-1'), ('apo', '0_2-2'), ('apo', '0_2-3'), ('apo', '0_3-2'), ('apo', '0_0-1'),
  ('apo', '0_0-2'), ('apo', '0_0-3'),
  ('lco', 'LS218ATEMP'), ('lco', '3424-01'), ('lco', '3424-02'), ('lco', '3424-03'), ('lco', '3424-04'),
  ('lco', '3424-05'), ('lco', '3424-08'), ('lco', '3424-09'), ('lco', 'AUX3424-0'),
  ('lco', 'VacPressure'), ('lco', 'CCPressure'), ('lco', 'TPG261-Vacuum')
),
flags AS (
  SELECT l.*, len(f) = 6 AS wf,
         len(f) = 6 AND EXISTS (SELECT 1 FROM pats p WHERE p.obs = l.obs AND contains(f[5], p.pattern)) AS matched
  FROM lines l
),
pos AS (
  SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS pos
  FROM flags WHERE wf
)
SELECT any_value(obs) AS obs, path, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
       count(*) FILTER (WHERE NOT wf) AS n_malformed,
       count(*) FILTER (WHERE wf AND NOT matched) AS n_unmatched,
       count(*) FILTER (WHERE matched AND pos % 30 = 0) AS n_loaded
FROM flags LEFT JOIN pos USING (path, line_no) GROUP BY path
