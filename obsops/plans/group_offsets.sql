WITH g AS (SELECT obs, night, indx, camera, count(*) AS n FROM detections GROUP BY ALL),
o AS (SELECT *, coalesce(sum(n) OVER (ORDER BY obs, night, indx, camera ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lo FROM g)
SELECT obs, night, indx, camera, n, CAST(lo AS BIGINT) AS lo, CAST(lo + n - 1 AS BIGINT) AS hi FROM o
