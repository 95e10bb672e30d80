SELECT series, period, label,
    row_number() OVER (ORDER BY md5(series || '|' || period || '|42'), series, period) <= ceil(count(*) OVER () / 5)
        AS is_test
FROM training_rows
