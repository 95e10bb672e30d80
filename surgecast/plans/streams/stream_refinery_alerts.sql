SELECT storm_id, refinery_id, min(ingested_at) AS first_seen_at, min(distance_km) AS closest_km,
    max(wind_speed_kt) AS max_wind_kt
FROM decoded_advisories JOIN position_distances USING (lat, lon)
WHERE distance_km <= 250
GROUP BY ALL
