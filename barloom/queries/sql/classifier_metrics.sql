WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM class_scores
    WINDOW rising AS (PARTITION BY symbol, horizon, model_name, fold, class_no ORDER BY score)
), classes AS (
    SELECT symbol, horizon, model_name, fold, class_no, count(*) AS n,
        (count(*) FILTER (target = class_no))::DOUBLE AS actual,
        (count(*) FILTER (prediction = class_no))::DOUBLE AS predicted,
        (count(*) FILTER (target = class_no AND prediction = class_no))::DOUBLE AS hits,
        sum(mean_rank) FILTER (target = class_no) AS rank_sum
    FROM ranked
    GROUP BY ALL
)
SELECT symbol, horizon, model_name, fold, n AS n_rows, sum(hits) / n AS accuracy,
    sum((rank_sum - actual * (actual + 1) / 2) / nullif(n - actual, 0)) / n AS auc,
    sum(if(actual = 0, 0, actual * (hits / actual))) / n AS recall,
    sum(if(predicted = 0, 0, actual * hits / predicted)) / n AS precision,
    sum(if(hits = 0, 0, actual * 2 / (actual / hits + predicted / hits))) / n AS f1,
    (sum(hits) * n - sum(actual * predicted)) / nullif(n * n - sum(actual * predicted), 0) AS kappa,
    coalesce(
        (sum(hits) * n - sum(actual * predicted))
            / nullif(sqrt((n * n - sum(predicted ** 2)) * (n * n - sum(actual ** 2))), 0),
        0
    ) AS mcc
FROM classes
GROUP BY symbol, horizon, model_name, fold, n
