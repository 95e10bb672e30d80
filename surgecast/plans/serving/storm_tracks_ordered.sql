SELECT storm_id, (row_number() OVER (PARTITION BY storm_id ORDER BY ingested_at, pub_date NULLS LAST))::INT AS seq,
    ingested_at AS recorded_at, pub_date, lat, lon, wind_speed_kt
FROM silver_storms
