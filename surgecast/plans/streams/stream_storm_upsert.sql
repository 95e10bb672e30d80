SELECT storm_id, storm_name, status, lat, lon, wind_speed_kt, true AS active, ingested_at AS recorded_at
FROM silver_storms
QUALIFY 1 = row_number() OVER (PARTITION BY storm_id ORDER BY ingested_at DESC, pub_date DESC NULLS LAST)
