WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, horizon ORDER BY ts) - 1 AS row_no,
        count(*) OVER (PARTITION BY symbol, horizon) AS n
    FROM future_class_labels
    WHERE split = 'train'
), uses AS (
    SELECT *, row_no < n - (4 - fold) * (n // 4) AS fits
    FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM numbered WHERE n >= 4)
    WHERE row_no < n - (3 - fold) * (n // 4)
)
SELECT symbol, horizon, fold, count(*) FILTER (fits) AS n_fit,
    count(*) FILTER (NOT fits) AS n_valid,
    min(ts) FILTER (fits) AS fit_start, max(ts) FILTER (fits) AS fit_end,
    min(ts) FILTER (NOT fits) AS valid_start, max(ts) FILTER (NOT fits) AS valid_end,
    (count(DISTINCT target) FILTER (fits))::INT AS fit_classes,
    (count(DISTINCT target) FILTER (NOT fits))::INT AS valid_classes
FROM uses
GROUP BY symbol, horizon, fold
