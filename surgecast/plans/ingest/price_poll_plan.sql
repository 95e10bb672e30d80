WITH held AS (
    SELECT series, max(period) AS latest_period, max(max(period)) OVER () AS today FROM silver_prices GROUP BY series
)
SELECT series, region, grade, latest_period,
    (date_diff('day', date_trunc('week', latest_period), date_trunc('week', today)) // 7)::INT AS weeks_behind,
    if(weeks_behind <= 104, 104, 1600) AS weeks_to_ask
FROM price_series LEFT JOIN held USING (series)
