SELECT percent::INT AS threshold_pct, count(outcome) AS buys, count(*) FILTER (outcome = 1) AS hits,
    (SELECT count(*) FROM signal_outcomes WHERE outcome = 1) - hits AS misses,
    coalesce(hits / nullif(buys, 0), 0) AS "precision",
    coalesce(hits / (SELECT nullif(count(*), 0) FROM signal_outcomes WHERE outcome = 1), 0) AS recall
FROM range(5, 100, 5) AS thresholds (percent) LEFT JOIN signal_outcomes ON probability >= percent::DOUBLE / 100
GROUP BY percent
