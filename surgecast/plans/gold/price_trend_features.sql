WITH trends AS (
    SELECT series, period, date_trunc('week', period)::TIMESTAMP AT TIME ZONE 'UTC' AS week, region, grade, price_usd,
        avg(price_usd) OVER (market ROWS 6 PRECEDING) AS price_7d_avg,
        (price_usd - lag(price_usd) OVER market) / lag(price_usd) OVER market AS price_pct_change
    FROM silver_prices
    WINDOW market AS (PARTITION BY region, grade ORDER BY period NULLS FIRST, series)
)
SELECT *, CASE WHEN price_pct_change > 0.03::DOUBLE THEN 1 ELSE 0 END AS label FROM trends
