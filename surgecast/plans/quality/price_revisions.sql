SELECT series, period, count(DISTINCT ingested_at) AS polls, count(DISTINCT price_usd) AS versions,
    first(price_usd ORDER BY ingested_at, price_usd DESC) AS first_price_usd,
    first(price_usd ORDER BY ingested_at DESC, price_usd DESC) AS latest_price_usd,
    first_price_usd <> latest_price_usd AS stale
FROM usable_prices
WHERE period IS NOT NULL
GROUP BY series, period
HAVING versions > 1
