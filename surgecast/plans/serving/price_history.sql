SELECT (row_number() OVER (ORDER BY period, series))::INT AS seq, period, price_usd, grade, region
FROM silver_prices
WHERE region = 'gulf-coast' AND grade = 'regular' AND period >= (SELECT max(period) - 90 FROM silver_prices)
