SELECT series, (row_number() OVER (PARTITION BY series ORDER BY period DESC))::INT AS recency, period, price_usd
FROM silver_prices
WHERE period IS NOT NULL
QUALIFY recency <= 104
