-- Each usable validation row once, with its prediction.
SELECT DISTINCT coin AS symbol, horizon, model_name, fold, row_no, target_class AS target, scores,
    list_position(scores, list_max(scores)) AS prediction
FROM validation_scores
WHERE target_class IS NOT NULL AND scores IS NOT NULL
