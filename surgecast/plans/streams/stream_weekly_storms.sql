SELECT date_trunc('week', pub_date) AS week, count(*) AS advisories, count(DISTINCT storm_id) AS active_storm_count,
    max(wind_speed_kt) AS max_wind_kt, avg(lat) AS storm_centroid_lat, avg(lon) AS storm_centroid_lon
FROM silver_storms WHERE pub_date IS NOT NULL GROUP BY ALL
