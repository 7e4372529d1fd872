WITH signals AS (
    SELECT run_id, coin AS symbol, signal_time AS ts, if(bool_or(held = 0), 0, 1) AS signal
    FROM supplied_signals
    WHERE held IS NOT NULL
    GROUP BY ALL
), traded AS (
    SELECT run_id, symbol, ts, signal, signal - lag(signal) OVER run AS positions, open AS price,
        open / nullif(lag(open) OVER run, 0) - 1 AS base_return
    FROM signals
    JOIN merged_bars USING (symbol, ts)
    WHERE open IS NOT NULL
    WINDOW run AS (PARTITION BY run_id, symbol ORDER BY ts)
), accounts AS (
    SELECT *, 10000 - sum(100 * price * coalesce(positions, signal)) OVER so_far AS cash,
        100 * signal * price AS stock
    FROM traded
    WINDOW so_far AS (PARTITION BY run_id, symbol ORDER BY ts)
)
SELECT *, cash + stock AS total, total / nullif(lag(total) OVER account, 0) - 1 AS returns
FROM accounts
WINDOW account AS (PARTITION BY run_id, symbol ORDER BY ts)
