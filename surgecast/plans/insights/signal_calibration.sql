SELECT (10 * least(floor(probability * 100 / 10), 9))::INT AS from_pct, count(*) AS signals,
    count(*) FILTER (outcome = 1) AS spikes, avg(probability) AS mean_probability, avg(outcome) AS spike_rate
FROM signal_outcomes GROUP BY from_pct
