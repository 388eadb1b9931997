-- uses: removable_exposures
SELECT obs, night, count(*) AS n_exposures, CAST(sum(bytes) AS BIGINT) AS bytes FROM removable_exposures GROUP BY ALL
