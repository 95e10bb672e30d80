WITH candidates AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(period, '^\d{4}-\d\d-\d\d$') AS DATE) AS period)
    FROM ingest_price_responses WHERE price_usd > 0
)
SELECT series, period, region, grade, price_usd, ingested_at
FROM candidates ANTI JOIN silver_prices USING (series, period)
WHERE period IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY series, period ORDER BY ingested_at, response_id, price_usd DESC)
