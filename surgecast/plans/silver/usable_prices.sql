-- Every bronze copy with a usable price, its period read as a date.
SELECT series, TRY_CAST(regexp_extract(period, '^\d{4}-\d\d-\d\d$') AS DATE) AS period,
    region, grade, price_usd, source_url, ingested_at
FROM bronze_prices
WHERE isfinite(price_usd) AND price_usd > 0
