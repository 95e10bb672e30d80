WITH points AS (
    SELECT storm_id, 6378137 * radians(lon) AS x, 6378137 * asinh(tan(radians(lat))) AS y
    FROM silver_storms WHERE abs(lat) < 90 AND abs(lon) <= 180
)
SELECT storm_id, point_id AS refinery_id, min(sqrt(pow(x - x_m, 2) + pow(y - y_m, 2))) AS nearest_m
FROM points JOIN mercator_points ON kind = 'refinery'
GROUP BY storm_id, point_id
HAVING nearest_m < 250000
