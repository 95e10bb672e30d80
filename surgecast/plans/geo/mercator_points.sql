WITH places AS (
    SELECT 'storm' AS kind, storm_id AS point_id, pub_date, lat, lon FROM storm_points_merged
    UNION ALL
    SELECT 'refinery', refinery_id, NULL, lat, lon FROM silver_refineries
)
SELECT kind, point_id, pub_date,
    CASE WHEN abs(lat) < 90 AND abs(lon) <= 180 THEN 6378137 * radians(lon) END AS x_m,
    CASE WHEN abs(lat) < 90 AND abs(lon) <= 180 THEN 6378137 * asinh(tan(radians(lat))) END AS y_m
FROM places
