SELECT DISTINCT symbol, horizon, model_name, class_no, score AS threshold,
    count(*) FILTER (target = class_no) OVER reached AS true_positives,
    count(*) FILTER (target != class_no) OVER reached AS false_positives,
    true_positives / nullif(count(*) FILTER (target = class_no) OVER curve, 0) AS tpr,
    false_positives / nullif(count(*) FILTER (target != class_no) OVER curve, 0) AS fpr
FROM class_scores
WINDOW curve AS (PARTITION BY symbol, horizon, model_name, class_no),
    reached AS (PARTITION BY symbol, horizon, model_name, class_no ORDER BY score DESC)
