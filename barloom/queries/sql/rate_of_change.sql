SELECT symbol, ts, close - base AS mom, if(base = 0, 0, 100 * (close / base - 1)) AS roc,
    if(base = 0, 0, (close - base) / base) AS rocp, if(base = 0, 0, close / base) AS rocr,
    if(base = 0, 0, 100 * close / base) AS rocr100
FROM (SELECT *, lag(close, 10) OVER (PARTITION BY symbol ORDER BY ts) AS base FROM complete_bars)
