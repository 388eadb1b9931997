WITH lines AS (
  SELECT path, line_no, any_value(regexp_extract_all(line, '[^ \t]+')) AS f
  FROM telemetry_lines GROUP BY path, line_no
),
t AS (
  SELECT path, line_no, TRY_CAST(f[1] || ' ' || f[2] AS TIMESTAMP) AS ts FROM lines WHERE len(f) = 6
),
w AS (
  SELECT *, max(ts) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM t WHERE ts IS NOT NULL
)
SELECT path, line_no, ts, (epoch_us(prev) - epoch_us(ts)) / 1e6 AS lag_seconds FROM w WHERE ts < prev
