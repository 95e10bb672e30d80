WITH ranked AS (
    SELECT *, date_trunc('quarter', created_at)::DATE AS quarter_start,
        rank() OVER (PARTITION BY quarter_start ORDER BY probability)
            + (count(*) OVER (PARTITION BY quarter_start, probability) - 1) / 2 AS mean_rank
    FROM signal_outcomes
)
SELECT quarter_start, count(*) AS signals, count(*) FILTER (outcome = 1) AS positives,
    (sum(mean_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * (signals - positives), 0) AS auc,
    coalesce(avg(outcome) FILTER (probability >= 0.65), 0) AS "precision",
    coalesce(avg((probability >= 0.65)::INT) FILTER (outcome = 1), 0) AS recall,
    coalesce(
        2 * sum(outcome) FILTER (probability >= 0.5) / nullif(count(*) FILTER (probability >= 0.5) + positives, 0), 0
    ) AS f1
FROM ranked GROUP BY quarter_start
