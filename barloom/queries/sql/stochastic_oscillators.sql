WITH ranges AS (
    SELECT *, max(high) OVER short AS top_5, min(low) OVER short AS bottom_5,
        max(high) OVER long AS top_14, min(low) OVER long AS bottom_14
    FROM complete_bars
    WINDOW short AS (PARTITION BY symbol ORDER BY ts ROWS 4 PRECEDING),
        long AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING)
), places AS (
    SELECT *, if(top_5 = bottom_5, 0, 100 * (close - bottom_5) / (top_5 - bottom_5)) AS k,
        if(top_14 = bottom_14, 0, -100 * (top_14 - close) / (top_14 - bottom_14)) AS r
    FROM ranges
), smoothed AS (
    SELECT *, avg(k) OVER (PARTITION BY symbol ORDER BY ts ROWS 2 PRECEDING) AS d FROM places
)
SELECT symbol, ts, if(row_no >= 6, k, NULL) AS fast_k, if(row_no >= 6, d, NULL) AS fast_d,
    if(row_no >= 8, d, NULL) AS slow_k,
    if(row_no >= 8, avg(d) OVER (PARTITION BY symbol ORDER BY ts ROWS 2 PRECEDING), NULL) AS slow_d,
    if(row_no >= 13, r, NULL) AS willr
FROM smoothed
