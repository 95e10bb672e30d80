-- The great-circle distance from every position that a storm ever had to every refinery.
WITH positions AS (
    SELECT lat, lon FROM storm_points_merged UNION SELECT lat, lon FROM decoded_advisories
)
SELECT p.lat, p.lon, refinery_id, capacity_bpd,
    2 * 6371.0 * asin(sqrt(least(1,
        pow(sin(radians(r.lat - p.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - p.lon) / 2), 2)
    ))) AS distance_km
FROM positions AS p JOIN silver_refineries AS r
    ON abs(p.lat) <= 90 AND abs(p.lon) <= 180 AND abs(r.lat) <= 90 AND abs(r.lon) <= 180
