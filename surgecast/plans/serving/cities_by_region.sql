SELECT region, (row_number() OVER (ORDER BY region))::INT AS seq, count(*)::INT AS city_count,
    list(city ORDER BY city) AS city_names
FROM cities GROUP BY region
