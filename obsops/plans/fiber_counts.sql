SELECT any_value(obs) AS obs, configuration_id, flavour, fiberType, count(*) AS n,
       count(*) FILTER (WHERE assigned = 1) AS n_assigned,
       count(*) FILTER (WHERE on_target = 1) AS n_on_target,
       count(*) FILTER (WHERE ra::VARCHAR IN ('nan', '-nan') OR dec::VARCHAR IN ('nan', '-nan') OR ra < 0 OR dec <= -999) AS n_bad_position,
       count(*) FILTER (WHERE fiberId <= 0) AS n_no_fiber
FROM (SELECT DISTINCT ON (configuration_id, flavour, positionerId, fiberType) * FROM fibermap)
GROUP BY configuration_id, flavour, fiberType
