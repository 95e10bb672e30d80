SELECT region, (SELECT count(*) FROM active_storms) AS active_storms,
    (SELECT max(coalesce(wind_speed_kt, 0)) FROM active_storms) AS max_wind_kt,
    price_usd AS regular_price_usd, period AS regular_period
FROM (SELECT DISTINCT region FROM silver_prices)
LEFT JOIN (FROM latest_price_per_grade WHERE grade = 'regular') USING (region)
