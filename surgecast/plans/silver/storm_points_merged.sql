SELECT *, 'live' AS origin FROM silver_storms
UNION ALL
SELECT *, 'archive' FROM silver_storm_history AS old
WHERE NOT EXISTS (
    FROM silver_storms AS live WHERE live.storm_id = old.storm_id AND live.pub_date IS NOT DISTINCT FROM old.pub_date
)
