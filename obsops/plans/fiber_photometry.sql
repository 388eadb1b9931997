WITH c AS (
  SELECT DISTINCT ON (configuration_id, flavour, positionerId, fiberType) *,
         CAST(bp_mag AS DOUBLE) - CAST(rp_mag AS DOUBLE) AS x, CAST(gaia_g_mag AS DOUBLE) AS g
  FROM fibermap WHERE flavour = 'F' AND spectrographId = 1 AND fiberId > 0
)
SELECT 'configuration' AS source, configuration_id AS id, fiberId, ra, dec, category = 'sky_boss' AS is_sky,
       contains(category, 'standard') AS is_standard,
       CASE WHEN gaia_g_mag::VARCHAR NOT IN ('nan', '-nan') AND gaia_g_mag < 15 THEN
         [mag[1],
          CAST(g - (0.13518 - 0.46245 * x - 0.25171 * x * x + 0.021349 * x * x * x) AS FLOAT),
          CAST(g - (-0.12879 + 0.24662 * x - 0.027464 * x * x - 0.049465 * x * x * x) AS FLOAT),
          CAST(g - (-0.29676 + 0.64728 * x - 0.10141 * x * x) AS FLOAT),
          mag[5]]
       ELSE mag END AS mag
FROM c
UNION ALL
SELECT 'plate', CAST(plateId AS BIGINT), fiberId, ra, dec, objType = 'SKY', contains(objType, 'STD'), mag
FROM (SELECT DISTINCT ON (plugid, row_no) * FROM plugmap) WHERE holeType = 'OBJECT' AND spectrographId = 1
