SELECT * FROM usable_prices
QUALIFY 1 = row_number() OVER (
    PARTITION BY series, period ORDER BY ingested_at DESC, price_usd DESC, region DESC, grade DESC, source_url DESC
)
