WITH latest AS (
    SELECT *, 1 = row_number() OVER (ORDER BY created_at DESC, signal_id DESC) AS is_newest
    FROM signal_log
    QUALIFY 1 = row_number() OVER (PARTITION BY series ORDER BY created_at DESC, signal_id DESC)
)
SELECT series, signal_id, coalesce(signal, 'WAIT') AS signal, coalesce(probability, 0) AS probability,
    threshold, created_at, features.max_wind_kt AS max_wind_kt, coalesce(is_newest, false) AS newest_overall
FROM latest FULL JOIN price_series USING (series)
