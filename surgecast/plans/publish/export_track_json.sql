SELECT storm_id, strftime(pub_date, '%Y-%m-%dT%H:%M:%S+00:00') AS pub_date,
    storm_name, status, lat, lon, wind_speed_kt,
    replace(strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS recorded_at
FROM silver_storms
