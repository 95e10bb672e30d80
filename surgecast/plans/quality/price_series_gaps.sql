SELECT series, lag(period) OVER in_series AS period_before, period AS period_after,
    (date_diff('day', date_trunc('week', period_before), date_trunc('week', period)) // 7 - 1)::INT AS missing_weeks,
    price_usd / lag(price_usd) OVER in_series AS price_ratio
FROM silver_prices
WHERE period IS NOT NULL
WINDOW in_series AS (PARTITION BY series ORDER BY period)
QUALIFY missing_weeks >= 1
