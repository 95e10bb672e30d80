SELECT count(DISTINCT storm_id) AS storm_rows, count(*) AS track_rows,
    (SELECT count(*) FROM silver_prices) AS price_rows, 1::BIGINT AS flag_rows, count(*) > 0 AS active,
    max(ingested_at) AS newest_recorded_at, (SELECT max(period) FROM silver_prices) AS newest_period
FROM silver_storms
