WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY week, region, grade, period, series) - 1 AS row_index,
        nullif(count(*) OVER () // 6, 0) AS size
    FROM training_rows
)
SELECT series, period, week, row_index,
    (CASE WHEN row_index >= size AND row_index < 6 * size THEN row_index // size - 1 END)::INT AS test_fold,
    size * (test_fold + 1) AS train_rows
FROM numbered
