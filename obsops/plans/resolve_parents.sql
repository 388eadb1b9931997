WITH f AS (
  SELECT path, configuration_id, flavour,
         CASE WHEN regexp_matches(trim(header['parent_configuration']), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(header['parent_configuration']) AS BIGINT) END AS parent
  FROM summary_headers
),
used AS (
  SELECT f.*, parent > 0 AND EXISTS (SELECT 1 FROM summary_headers p
                                     WHERE p.configuration_id = f.parent AND p.flavour = f.flavour) AS u
  FROM f
)
SELECT path, configuration_id, flavour, parent,
       CASE WHEN coalesce(u, false) THEN parent ELSE configuration_id END AS resolved_id,
       coalesce(u, false) AS used_parent
FROM used
