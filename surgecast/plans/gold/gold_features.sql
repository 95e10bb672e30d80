SELECT series, period, week, region, grade, price_usd,
    coalesce(max_wind_kt, 0) AS max_wind_kt, coalesce(active_storm_count, 0) AS active_storm_count,
    coalesce(storm_centroid_lat, 0) AS storm_centroid_lat, coalesce(storm_centroid_lon, 0) AS storm_centroid_lon,
    price_7d_avg, price_pct_change,
    coalesce(refinery_capacity_at_risk_pct, 0) AS refinery_capacity_at_risk_pct, label
FROM price_trend_features LEFT JOIN weekly_storm_summary USING (week)
