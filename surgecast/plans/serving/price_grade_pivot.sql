SELECT region, period,
    max(price_usd) FILTER (grade = 'regular') AS regular,
    max(price_usd) FILTER (grade = 'midgrade') AS midgrade,
    max(price_usd) FILTER (grade = 'premium') AS premium
FROM silver_prices
WHERE grade IN ('regular', 'midgrade', 'premium') AND period >= (SELECT max(period) - 730 FROM silver_prices)
GROUP BY region, period
