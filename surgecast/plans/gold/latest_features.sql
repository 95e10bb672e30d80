SELECT region, grade, series, period, week,
    max_wind_kt::DOUBLE AS max_wind_kt, active_storm_count::DOUBLE AS active_storm_count,
    storm_centroid_lat, storm_centroid_lon, price_7d_avg, price_pct_change, refinery_capacity_at_risk_pct
FROM gold_features
WHERE period IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY region, grade ORDER BY period DESC, series DESC)
