WITH h AS (SELECT DISTINCT ON (plugid, row_no) plugid, row_no, ra, dec FROM plugmap),
s AS (SELECT DISTINCT ON (catalogue, source_id) source_id, ra AS sra, dec AS sdec FROM star_catalog),
p AS (
  SELECT h.plugid, h.row_no, s.source_id,
         degrees(2 * asin(sqrt(least(1.0, sin(radians(s.sdec - h.dec) / 2) ^ 2
           + cos(radians(h.dec)) * cos(radians(s.sdec)) * sin(radians(s.sra - h.ra) / 2) ^ 2)))) AS sep
  FROM h JOIN s ON abs(s.sdec - h.dec) <= 0.1 / 3600.0
),
r AS (
  SELECT plugid, row_no, source_id, sep * 3600.0 AS sep_arcsec,
         CAST(row_number() OVER (PARTITION BY plugid, row_no ORDER BY sep, source_id) AS INTEGER) AS rank
  FROM p WHERE sep <= 0.1 / 3600.0
)
SELECT * FROM r WHERE rank <= 500
