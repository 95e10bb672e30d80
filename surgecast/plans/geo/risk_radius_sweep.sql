WITH threatened AS (
    SELECT DISTINCT radius_km, date_trunc('week', pub_date) AS week, refinery_id, capacity_bpd
    FROM storm_points_merged
    JOIN position_distances USING (lat, lon)
    JOIN (VALUES (50), (100), (250), (500)) AS radii (radius_km) ON distance_km <= radius_km
    WHERE pub_date IS NOT NULL
)
SELECT radius_km, week, count(*) AS refineries_at_risk,
    sum(capacity_bpd) / (SELECT sum(capacity_bpd) FROM silver_refineries) AS refinery_capacity_at_risk_pct
FROM threatened GROUP BY radius_km, week
