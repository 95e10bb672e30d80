SELECT city, cities.region, fetched_at, category, phase, condition_label, temp_f
FROM cities LEFT JOIN weather_conditions USING (city)
QUALIFY 1 = row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, observation_id DESC)
