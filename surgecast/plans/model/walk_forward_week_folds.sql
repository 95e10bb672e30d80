WITH blocks AS (
    SELECT week, label, min(row_index) OVER (PARTITION BY week) // nullif(count(*) OVER () // 6, 0) AS block
    FROM walk_forward_folds JOIN training_rows USING (series, period, week)
)
SELECT fold::INT AS fold, count(*) FILTER (block <= fold) AS train_rows, count(*) FILTER (block > fold) AS test_rows,
    count(*) FILTER (block > fold AND label = 1) AS test_positives,
    max(week) FILTER (block <= fold) AS last_train_week,
    min(week) FILTER (block > fold) AS first_test_week, max(week) FILTER (block > fold) AS last_test_week
FROM range(5) AS folds (fold) JOIN blocks ON block <= fold + 1
GROUP BY fold
HAVING test_rows > 0
