SELECT refinery_id, year(pub_date)::INT AS season, count(DISTINCT storm_id) AS storms,
    count(DISTINCT date_trunc('week', pub_date)) AS weeks_at_risk,
    min(distance_km) AS closest_km, max(wind_speed_kt) AS max_wind_kt
FROM storm_refinery_distances
WHERE pub_date IS NOT NULL
GROUP BY ALL
