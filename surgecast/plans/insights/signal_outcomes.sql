-- Every signal that can be judged, with whether its series spiked in the following week.
SELECT signal_id, created_at, probability, max(label) AS outcome
FROM signal_log JOIN price_trend_features AS trends
    ON trends.series = signal_log.series AND week = date_trunc('week', created_at) + INTERVAL 7 DAYS
WHERE probability BETWEEN 0 AND 1
GROUP BY ALL
