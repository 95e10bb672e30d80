SELECT region, grade, series, period, price_usd, (max(period) OVER () - period)::INT AS days_behind
FROM silver_prices
WHERE period IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY region, grade ORDER BY period DESC, series DESC)
