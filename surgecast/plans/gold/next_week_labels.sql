SELECT series, period, region, grade, lead(period) OVER market AS next_period,
    lead(price_pct_change) OVER market AS next_pct_change, lead(label) OVER market AS next_label
FROM price_trend_features
WHERE period IS NOT NULL
WINDOW market AS (PARTITION BY region, grade ORDER BY period, series)
