WITH first_run AS (
    SELECT * EXCLUDE (source_url) FROM usable_prices
    WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY series, period ORDER BY ingested_at DESC, price_usd DESC, region DESC, grade DESC
    )
)
SELECT * FROM first_run
UNION ALL
SELECT * EXCLUDE (source_url) FROM silver_prices ANTI JOIN first_run USING (series, period)
