SELECT * EXCLUDE (active), recorded_at >= max(recorded_at) OVER () - INTERVAL 24 HOURS AS reported_recently
FROM stream_storm_upsert
