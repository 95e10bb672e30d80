WITH counts (table_name, rows_read, rows_valid, rows_written) AS (
    SELECT 'silver_storms', count(*), count(*) FILTER (storm_id <> ''), (SELECT count(*) FROM silver_storms)
    FROM bronze_storms
    UNION ALL
    SELECT 'silver_prices', count(*), (SELECT count(*) FROM usable_prices), (SELECT count(*) FROM silver_prices)
    FROM bronze_prices
    UNION ALL
    SELECT 'silver_refineries', count(*), count(*) FILTER (isfinite(capacity_bpd) AND capacity_bpd > 0),
        (SELECT count(*) FROM silver_refineries)
    FROM bronze_refineries
)
SELECT table_name, rows_read, rows_read - rows_valid AS rows_rejected,
    rows_valid - rows_written AS rows_superseded, rows_written
FROM counts
