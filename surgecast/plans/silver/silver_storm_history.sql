WITH timed AS (
    SELECT * REPLACE (
        try_strptime(regexp_extract(pub_date, '^\d{8} \d{4}$'), '%Y%m%d %H%M') AT TIME ZONE 'UTC' AS pub_date
    )
    FROM ingest_track_archive
)
SELECT storm_id, pub_date, storm_name, status,
    TRY_CAST(regexp_extract(lat, '[0-9.]+') AS DOUBLE) * if(contains(lat, 'S'), -1, 1) AS lat,
    TRY_CAST(regexp_extract(lon, '[0-9.]+') AS DOUBLE) * if(contains(lon, 'W'), -1, 1) AS lon,
    TRY_CAST(regexp_extract(wind_speed_kt, '^[+-]?\d+$') AS INT) AS wind_speed_kt,
    ingested_at
FROM timed
QUALIFY 1 = row_number() OVER (PARTITION BY storm_id, pub_date ORDER BY ingested_at DESC, file_name DESC, line_no DESC)
