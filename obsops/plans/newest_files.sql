WITH f AS (
  SELECT lower(trim(obs)) AS obs, path, regexp_extract_all(line, '[^ \t]+') AS fl FROM telemetry_lines
),
per_file AS (
  SELECT obs, path,
         max(CASE WHEN len(fl) = 6 THEN TRY_CAST(fl[1] || ' ' || fl[2] AS TIMESTAMP) END) AS last_time
  FROM f GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY obs ORDER BY last_time DESC NULLS LAST, path) AS INTEGER) AS rank
  FROM per_file
)
SELECT obs, path, last_time, rank FROM ranked WHERE rank <= 5
