SELECT obs, night, coalesce(lower(trim(header['FLAVOR'])), 'unknown') AS flavor, count(*) AS n, sum(exptime) AS exptime_sum
FROM (SELECT DISTINCT ON (exposure_id) * FROM exposures) GROUP BY ALL
