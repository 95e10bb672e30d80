SELECT (row_number() OVER (ORDER BY period DESC, series))::INT AS seq, period, price_usd, grade, region, series
FROM silver_prices
WHERE period IS NOT NULL
QUALIFY seq <= 9
