SELECT symbol, horizon, model_name, target, prediction, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY symbol, horizon, model_name, target) AS target_share
FROM scored_rows
GROUP BY symbol, horizon, model_name, target, prediction
