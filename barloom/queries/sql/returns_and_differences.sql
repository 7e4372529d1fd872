SELECT symbol, ts,
    filled / nullif(lag(filled, 1) OVER coin, 0) - 1 AS ret_1,
    filled / nullif(lag(filled, 5) OVER coin, 0) - 1 AS ret_5,
    filled / nullif(lag(filled, 10) OVER coin, 0) - 1 AS ret_10,
    filled / nullif(lag(filled, 60) OVER coin, 0) - 1 AS ret_60,
    filled / nullif(lag(filled, 180) OVER coin, 0) - 1 AS ret_180,
    volume - lag(volume, 1) OVER coin AS volume_diff_1,
    volume - lag(volume, 5) OVER coin AS volume_diff_5,
    volume - lag(volume, 10) OVER coin AS volume_diff_10,
    volume - lag(volume, 60) OVER coin AS volume_diff_60,
    volume - lag(volume, 180) OVER coin AS volume_diff_180,
    trades - lag(trades, 1) OVER coin AS trades_diff_1,
    trades - lag(trades, 5) OVER coin AS trades_diff_5,
    trades - lag(trades, 10) OVER coin AS trades_diff_10,
    trades - lag(trades, 60) OVER coin AS trades_diff_60,
    trades - lag(trades, 180) OVER coin AS trades_diff_180
FROM aligned_panel
JOIN gap_filling USING (symbol, ts)
WINDOW coin AS (PARTITION BY symbol ORDER BY ts)
