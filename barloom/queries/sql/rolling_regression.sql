SELECT symbol, ts, slope, mean - 6.5 * slope AS intercept, mean + 6.5 * slope AS fitted,
    mean + 7.5 * slope AS forecast, degrees(atan(slope)) AS angle
FROM (
    SELECT symbol, ts, avg(close) OVER recent AS mean,
        if(row_no >= 13, regr_slope(close, row_no) OVER recent, NULL) AS slope
    FROM complete_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING)
)
