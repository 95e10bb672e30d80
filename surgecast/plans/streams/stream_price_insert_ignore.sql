SELECT * EXCLUDE (source_url) FROM usable_prices
WHERE period IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY series, period ORDER BY ingested_at, price_usd DESC, region DESC, grade DESC
)
