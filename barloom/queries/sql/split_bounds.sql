SELECT max(ts) - INTERVAL 42 DAY AS train_start, max(ts) - INTERVAL 14 DAY AS test_start,
    max(ts) - INTERVAL 7 DAY AS holdout_start, max(ts) AS last_ts,
    count(*) FILTER (days_back > 14 AND days_back <= 42) AS n_train,
    count(*) FILTER (days_back > 7 AND days_back <= 14) AS n_test,
    count(*) FILTER (days_back <= 7) AS n_holdout,
    count(*) FILTER (days_back > 42) AS n_earlier
FROM (SELECT ts, (epoch_ms(max(ts) OVER ()) - epoch_ms(ts)) / 86400000 AS days_back FROM time_axis)
