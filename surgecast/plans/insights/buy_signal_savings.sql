WITH weekly AS (
    SELECT series, week, arg_max(price_usd, period) AS price FROM price_trend_features GROUP BY ALL
)
SELECT date_trunc('month', created_at)::DATE AS month_start, signal, count(*) AS signals,
    count(*) FILTER (later.price > present.price) AS rises,
    avg(present.price) AS mean_price_now_usd, avg(later.price) AS mean_price_next_usd
FROM signal_log
JOIN weekly AS present ON present.series = signal_log.series AND present.week = date_trunc('week', created_at)
JOIN weekly AS later ON later.series = signal_log.series AND later.week = present.week + INTERVAL 7 DAYS
GROUP BY ALL
