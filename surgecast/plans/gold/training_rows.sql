SELECT series, period, week, region, grade,
    max_wind_kt::DOUBLE AS max_wind_kt, active_storm_count::DOUBLE AS active_storm_count,
    storm_centroid_lat, storm_centroid_lon, price_7d_avg, price_pct_change, refinery_capacity_at_risk_pct, label
FROM gold_features
WHERE period IS NOT NULL AND price_pct_change IS NOT NULL
