WITH weeks AS (
    SELECT date_trunc('week', pub_date) AS week, max(wind_speed_kt) AS max_wind_kt,
        count(DISTINCT storm_id) AS active_storm_count, avg(lat) AS storm_centroid_lat, avg(lon) AS storm_centroid_lon
    FROM storm_points_merged WHERE pub_date IS NOT NULL GROUP BY 1
)
SELECT weeks.*, coalesce(refinery_capacity_at_risk_pct, 0) AS refinery_capacity_at_risk_pct
FROM weeks LEFT JOIN weekly_capacity_at_risk USING (week)
