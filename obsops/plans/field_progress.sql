-- Good and rejected science exposures per site and field, after the header corrections.
-- uses: header_fix_state
WITH cards AS (
  SELECT obs, night,
    lower(regexp_replace(header['FLAVOR'], '^\s+|\s+$', '', 'g')) AS flavor,
    lower(regexp_replace(header['QUALITY'], '^\s+|\s+$', '', 'g')) AS quality,
    try_cast(regexp_replace(header['EXPTIME'], '^\s+|\s+$', '', 'g') AS DOUBLE) AS seconds,
    coalesce(nullif(regexp_replace(header['FIELDID'], '^\s+|\s+$', '', 'g'), ''), 'unknown') AS field_id
  FROM header_fix_state
),
judged AS (
  SELECT *, coalesce(quality NOT IN ('bad', 'test'), true)
    AND coalesce(seconds > 0 AND isfinite(seconds), false) AS good
  FROM cards WHERE flavor = 'science'
)
SELECT obs, field_id, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_rejected,
  count(DISTINCT night) FILTER (WHERE good) AS n_nights,
  coalesce(sum(seconds) FILTER (WHERE good), 0) AS exptime_sum, max(night) FILTER (WHERE good) AS last_night
FROM judged GROUP BY ALL
