WITH p AS (
  SELECT obs, configuration_id,
         CASE WHEN regexp_matches(trim(header['field_id']), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(header['field_id']) AS BIGINT) END AS field_id,
         CASE WHEN regexp_matches(trim(header['MJD']), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(header['MJD']) AS BIGINT) END AS mjd
  FROM summary_headers WHERE flavour = ''
)
SELECT obs, field_id, count(DISTINCT configuration_id) AS n_configurations, count(DISTINCT mjd) AS n_nights,
       min(mjd) AS first_night, max(mjd) AS last_night
FROM p WHERE field_id IS NOT NULL AND mjd IS NOT NULL GROUP BY obs, field_id
