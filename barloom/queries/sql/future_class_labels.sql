SELECT symbol, horizon, labels.ts, now.split, target, target_ts,
    now.split != later.split AS crosses_split
FROM (
    SELECT symbol, period AS horizon, ts, lead(class_no, period) OVER coin AS target,
        lead(ts, period) OVER coin AS target_ts
    FROM return_classes
    WHERE period > 1
    WINDOW coin AS (PARTITION BY symbol, period ORDER BY ts)
) AS labels
JOIN split_times AS now ON now.ts = labels.ts
JOIN split_times AS later ON later.ts = target_ts
WHERE target IS NOT NULL
