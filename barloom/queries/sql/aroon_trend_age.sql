SELECT symbol, ts, aroon_up, aroon_down, aroon_up - aroon_down AS aroon_osc
FROM (
    SELECT symbol, ts,
        if(row_no >= 14, row_no - 14, NULL) AS oldest,
        100 * (arg_max(row_no, (high, row_no)) OVER recent - oldest) / 14 AS aroon_up,
        100 * (arg_max(row_no, (-low, row_no)) OVER recent - oldest) / 14 AS aroon_down
    FROM complete_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 14 PRECEDING)
)
