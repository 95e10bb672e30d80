SELECT point_id AS storm_id, count(*) AS points,
    degrees((min(x_m) - 250000) / 6378137) AS west,
    degrees((max(x_m) + 250000) / 6378137) AS east,
    degrees(2 * atan(exp((min(y_m) - 250000) / 6378137)) - pi() / 2) AS south,
    degrees(2 * atan(exp((max(y_m) + 250000) / 6378137)) - pi() / 2) AS north
FROM mercator_points
WHERE kind = 'storm' AND x_m IS NOT NULL
GROUP BY point_id
