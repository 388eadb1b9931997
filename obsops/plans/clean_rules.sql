SELECT lower(trim(obs)) AS obs, night, row_no, fileroot, upper(keyword) AS keyword, value,
       regexp_full_match(fileroot, 'sdR-[A-Za-z0-9?]{2}-[0-9]{8}') AS pattern_ok
FROM (SELECT DISTINCT ON (obs, night, row_no) * FROM header_fixes)
