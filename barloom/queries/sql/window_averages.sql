SELECT symbol, ts,
    if(row_no >= 29, list_avg(closes), NULL) AS sma,
    if(row_no >= 29, list_sum(list_transform(closes, lambda c, i: c * i)) / 465, NULL) AS wma,
    if(row_no >= 29, list_sum(list_transform(closes, lambda c, i: c * least(i, 31 - i))), NULL)
        / 240 AS trima,
    if(row_no >= 13, (max(close) OVER recent + min(close) OVER recent) / 2, NULL) AS midpoint,
    if(row_no >= 13, (max(high) OVER recent + min(low) OVER recent) / 2, NULL) AS midprice
FROM (
    SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 29 PRECEDING) AS closes
    FROM complete_bars
)
WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 13 PRECEDING)
