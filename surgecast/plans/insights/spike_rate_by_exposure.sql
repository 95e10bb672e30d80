SELECT grade,
    CASE WHEN active_storm_count = 0 THEN 'calm' WHEN refinery_capacity_at_risk_pct = 0 THEN 'storm_only'
        WHEN refinery_capacity_at_risk_pct < 0.25 THEN 'low_risk' ELSE 'high_risk' END AS exposure,
    count(*) AS price_rows, count(DISTINCT week) AS weeks, count(*) FILTER (label = 1) AS spikes,
    count(*) FILTER (label = 1) / count(*) AS spike_rate, max(price_pct_change) AS max_pct_change
FROM training_rows GROUP BY ALL
