WITH pairs AS (
  SELECT path, unnest(map_keys(header)) AS key, unnest(map_values(header)) AS value FROM summary_headers
),
p AS (
  SELECT *, trim(value) AS v,
         regexp_matches(trim(value), '^[+-]?[0-9]+$') AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL AS is_l,
         (regexp_matches(trim(value), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
          OR lower(regexp_replace(trim(value), '^[+-]', '')) = 'nan') AS is_d
  FROM pairs
),
k AS (SELECT key, bool_and(is_l) AS all_l, bool_and(is_d) AS all_d FROM p GROUP BY key),
t AS (SELECT p.*, CASE WHEN all_l THEN 'long' WHEN all_d THEN 'double' ELSE 'string' END AS type
      FROM p JOIN k USING (key))
SELECT path, key, type,
       CASE WHEN type = 'long' THEN TRY_CAST(v AS BIGINT) END AS value_long,
       CASE WHEN type = 'double' THEN TRY_CAST(v AS DOUBLE) END AS value_double,
       CASE WHEN type = 'string' THEN value END AS value_string
FROM t
