-- Raw telemetry lines to the calibrated series (obs, quantity, mjd, cal).
WITH rules(obs, rank, pattern, quantity, kind, a, b, c) AS (
  VALUES
  ('apo', 1, 'E2A0820-1', 'ln2', 'div', 0.588, 0.02352, 0.0),
  ('apo', 2, 'TPG261-Vacuum', 'TPG', 'id', 0.0, 0.0, 0.0),
  ('apo', 3, 'VacPressure', 'MKS', 'id', 0.0, 0.0, 0.0),
  ('apo', 4, 'CCPressure', 'MKS_CC', 'id', 0.0, 0.0, 0.0),
  ('apo', 5, 'E1BEE20_1-1', 'Tent', 'lin', 0.9971, 377.87, 0.0),
  ('apo', 6, 'E1BEE20_1-2', 'DetPole', 'lin', 0.9973, 379.83, 0.0),
  ('apo', 7, 'E1BEE20_0-3', 'CameraAft', 'lin', 0.9941, 382.665, 0.0),
  ('apo', 8, 'LS340-TempA', 'DetA', 'id', 0.0, 0.0, 0.0),
  ('apo', 9, 'LS340-TempB', 'DetB', 'id', 0.0, 0.0, 0.0),
  ('apo', 10, 'LS340-TempC', 'DetC', 'id', 0.0, 0.0, 0.0),
  ('apo', 11, '0_0-0', 'VPH', 'lin', 0.9955, 380.33, 0.0),
  ('apo', 12, '0_1-0', 'CPMid', 'lin', 0.9967, 379.14, 0.0),
  ('apo', 13, '0_2-0', 'CPHang', 'lin', 0.9986, 377.87, 0.0),
  ('apo', 14, '0_2-1', 'CPCorner', 'lin', 0.9956, 379.30, 0.0),
  ('apo', 15, '0_2-2', 'Coll', 'lin', 0.9933, 383.50, 0.0),
  ('apo', 16, '0_2-3', 'RadE', 'lin', 0.9963, 379.50, 0.0),
  ('apo', 17, '0_3-2', 'TBoard', 'lin_off', 0.9963, 381.01, -217.0),
  ('apo', 18, '0_0-1', 'CamFwd', 'lin', 0.9980, 378.33, 0.0),
  ('apo', 19, '0_0-2', 'CamMid', 'lin', 1.0000, 378.20, 0.0),
  ('apo', 20, '0_0-3', 'CamAft', 'lin', 0.9941, 382.665, 0.0),
  ('lco', 1, 'LS218ATEMP', 'DetT', 'id', 0.0, 0.0, 0.0),
  ('lco', 2, '3424-01', 'CamFwd', 'lin', 0.4312018563, 453.5483725, 0.0),
  ('lco', 3, '3424-02', 'CamMid', 'lin', 0.4311467087, 453.1854964, 0.0),
  ('lco', 4, '3424-03', 'CamAft', 'lin', 0.4312375198, 453.7772908, 0.0),
  ('lco', 5, '3424-04', 'CPMid', 'lin', 0.4310049009, 453.3089586, 0.0),
  ('lco', 6, '3424-05', 'Tent', 'lin', 0.431192618, 453.8104834, 0.0),
  ('lco', 7, '3424-05', 'Tent', 'lin', 0.431192618, 453.8104834, 0.0),
  ('lco', 8, '3424-08', 'CPHang', 'lin', 0.4309846833, 453.4413494, 0.0),
  ('lco', 9, '3424-09', 'CPCorner', 'lin', 0.4309548678, 453.4724764, 0.0),
  ('lco', 10, 'AUX3424-0', 'ln2', 'mul', 26.0, 51.8, 0.0),
  ('lco', 11, 'VacPressure', 'MKS', 'id', 0.0, 0.0, 0.0),
  ('lco', 12, 'CCPressure', 'MKS_CC', 'id', 0.0, 0.0, 0.0),
  ('lco', 13, 'TPG261-Vacuum', 'TPG', 'id', 0.0, 0.0, 0.0)
),
lines AS (
  SELECT lower(trim(obs)) AS obs, path, line_no, any_value(line) AS line
  FROM telemetry_lines GROUP BY ALL
),
fields AS (
  SELECT obs, path, line_no, regexp_extract_all(line, '[^ \t]+') AS f FROM lines
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS pos
  FROM fields WHERE len(f) = 6
),
kept AS (
  SELECT obs, path, line_no, f[5] AS sensor, TRY_CAST(trim(f[6]) AS DOUBLE) AS v,
         epoch(TRY_CAST(f[1] || ' ' || f[2] AS TIMESTAMP)) / 86400.0 + 40587.0 AS mjd
  FROM numbered WHERE pos % 30 = 0
),
ranked AS (
  SELECT k.obs, k.path, k.line_no, k.v, k.mjd, max(r.rank) AS rank
  FROM kept k JOIN rules r ON r.obs = k.obs AND contains(k.sensor, r.pattern)
  GROUP BY ALL
),
cal AS (
  SELECT x.obs, r.quantity, x.mjd, x.path, x.line_no,
         CASE r.kind
           WHEN 'id' THEN x.v
           WHEN 'div' THEN (x.v - r.a::DOUBLE) / r.b::DOUBLE
           WHEN 'mul' THEN x.v * r.a::DOUBLE + r.b::DOUBLE
           WHEN 'lin' THEN (r.a::DOUBLE - x.v) * r.b::DOUBLE + 78.0
           ELSE (r.a::DOUBLE - x.v) * r.b::DOUBLE + 78.0 + r.c::DOUBLE
         END AS cal
  FROM ranked x JOIN rules r ON r.obs = x.obs AND r.rank = x.rank
  WHERE x.v IS NOT NULL AND x.mjd IS NOT NULL
)
SELECT obs, quantity, mjd, arg_max(cal, (path, line_no)) AS cal
FROM cal GROUP BY obs, quantity, mjd
