SELECT symbol, horizon, model_name, place, n_folds, auc, accuracy, place = 1 AS winner
FROM (
    SELECT symbol, horizon, model_name, count(*)::INT AS n_folds, avg(auc) AS auc,
        avg(accuracy) AS accuracy,
        (row_number() OVER (
            PARTITION BY symbol, horizon ORDER BY round(avg(auc), 9) DESC, model_name
        ))::INT AS place
    FROM classifier_metrics
    WHERE auc IS NOT NULL
    GROUP BY symbol, horizon, model_name
)
WHERE place <= 5
