SELECT signal_id, series, created_at,
    CASE WHEN probability BETWEEN 0 AND 1 THEN floor(probability * 100 + 0.5)::INT END AS confidence_pct
FROM signal_log
QUALIFY signal = 'BUY' AND lag(signal) OVER (PARTITION BY series ORDER BY created_at, signal_id) IS DISTINCT FROM 'BUY'
