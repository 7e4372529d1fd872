SELECT symbol, period, class_no, count(*) AS n_values, avg(ret) AS mean, stddev_samp(ret) AS std,
    min(ret) AS minimum, quantile_cont(ret, 0.25) AS q25, quantile_cont(ret, 0.5) AS q50,
    quantile_cont(ret, 0.75) AS q75, max(ret) AS maximum,
    (count(*) OVER (PARTITION BY symbol, period))::INT AS n_classes
FROM return_classes
JOIN split_times USING (ts)
WHERE split = 'train' AND class_no IS NOT NULL
GROUP BY symbol, period, class_no
