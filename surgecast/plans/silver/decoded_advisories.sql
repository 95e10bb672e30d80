-- Every bronze advisory with an id, decoded, next to the raw text that breaks ties.
WITH split AS (
    SELECT *, regexp_extract(
        pub_date, '^[A-Za-z]{3}, (\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) (GMT|UTC|EDT|EST|CDT|CST)$',
        ['clock', 'zone']
    ) AS stamp
    FROM bronze_storms WHERE storm_id <> ''
)
SELECT storm_id,
    (try_strptime(stamp.clock, '%d %b %Y %H:%M:%S') + to_hours(
        CASE stamp.zone WHEN 'EDT' THEN 4 WHEN 'EST' THEN 5 WHEN 'CDT' THEN 5 WHEN 'CST' THEN 6 ELSE 0 END
    )) AT TIME ZONE 'UTC' AS pub_date,
    storm_name, status,
    TRY_CAST(regexp_extract(lat, '[0-9.]+') AS DOUBLE) * if(contains(lat, 'S'), -1, 1) AS lat,
    TRY_CAST(regexp_extract(lon, '[0-9.]+') AS DOUBLE) * if(contains(lon, 'W'), -1, 1) AS lon,
    TRY_CAST(regexp_extract(wind_speed_kt, '^ *([+-]?\d+) *$', 1) AS INT) AS wind_speed_kt,
    ingested_at, split.lat AS raw_lat, split.lon AS raw_lon, split.wind_speed_kt AS raw_wind
FROM split
