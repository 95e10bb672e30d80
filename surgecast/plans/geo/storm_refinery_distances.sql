SELECT storm_id, pub_date, refinery_id, wind_speed_kt, capacity_bpd, distance_km
FROM storm_points_merged JOIN position_distances USING (lat, lon)
WHERE distance_km <= 250
