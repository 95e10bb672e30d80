WITH documents AS (
    SELECT DISTINCT observation_id, city, fetched_at, CASE WHEN json_valid(body) THEN body END AS doc FROM weather_polls
), fields AS (
    SELECT *, TRY_CAST(coalesce(doc ->> '$.current.weather_code', '0') AS DOUBLE) AS code,
        CASE WHEN code = floor(code) THEN TRY_CAST(code AS INT) END AS weather_code,
        TRY_CAST(coalesce(doc ->> '$.current.is_day', '1') AS DOUBLE) AS is_day,
        TRY_CAST(doc ->> '$.current.temperature_2m' AS DOUBLE) AS temp_c,
        try_strptime(doc ->> '$.daily.sunrise[0]', '%Y-%m-%dT%H:%M') AT TIME ZONE 'America/New_York' AS sunrise,
        try_strptime(doc ->> '$.daily.sunset[0]', '%Y-%m-%dT%H:%M') AT TIME ZONE 'America/New_York' AS sunset,
        INTERVAL 40 MINUTES AS twilight
    FROM documents WHERE json_type(doc) = 'OBJECT'
), named AS (
    SELECT *,
        CASE WHEN weather_code = 0 THEN 'clear' WHEN weather_code <= 3 THEN 'partly_cloudy'
            WHEN weather_code <= 48 THEN 'cloudy' WHEN weather_code <= 82 THEN 'rain'
            WHEN weather_code >= 95 THEN 'storm' ELSE 'cloudy' END AS category,
        CASE
            WHEN sunset IS NOT NULL AND fetched_at >= sunrise - twilight AND fetched_at < sunrise + twilight THEN 'dawn'
            WHEN sunrise IS NOT NULL AND fetched_at >= sunset - twilight AND fetched_at < sunset + twilight THEN 'dusk'
            WHEN is_day = 1 THEN 'day' ELSE 'night' END AS phase
    FROM fields
)
SELECT observation_id, city, region, fetched_at, weather_code, category, phase,
    CASE if(category = 'clear', phase, category)
        WHEN 'partly_cloudy' THEN 'Partly Cloudy' WHEN 'cloudy' THEN 'Overcast' WHEN 'rain' THEN 'Rain'
        WHEN 'storm' THEN 'Thunderstorm' WHEN 'dawn' THEN 'Sunrise' WHEN 'dusk' THEN 'Sunset'
        WHEN 'day' THEN 'Clear' ELSE 'Clear Night' END AS condition_label,
    temp_c, TRY_CAST(floor(temp_c * 9 / 5 + 32 + 0.5) AS INT) AS temp_f
FROM named LEFT JOIN cities USING (city)
