SELECT 'storm_id_missing' AS rule_name, count(*) AS rows_checked,
    count(*) FILTER (coalesce(storm_id, '') = '') AS violations
FROM bronze_storms
UNION ALL
SELECT 'storm_id_repeated', count(*), count(nullif(storm_id, '')) - count(DISTINCT nullif(storm_id, ''))
FROM bronze_storms
UNION ALL
SELECT 'track_without_storm', count(*),
    (SELECT count(*) FROM silver_storm_history ANTI JOIN bronze_storms USING (storm_id))
FROM silver_storm_history
UNION ALL
SELECT 'price_missing', count(*), count(*) - count(price_usd) FROM bronze_prices
UNION ALL
SELECT 'price_key_repeated', count(*), count(period) - count(DISTINCT (series, period)) FILTER (period IS NOT NULL)
FROM bronze_prices
UNION ALL
SELECT 'signal_not_allowed', count(*), count(*) FILTER (signal NOT IN ('BUY', 'WAIT')) FROM signal_log
