WITH averaged AS (
    SELECT symbol, ts, open AS price, avg(open) OVER fast AS sma_60, avg(open) OVER slow AS sma_180
    FROM merged_bars
    WHERE open IS NOT NULL
    WINDOW fast AS (PARTITION BY symbol ORDER BY ts ROWS 59 PRECEDING),
        slow AS (PARTITION BY symbol ORDER BY ts ROWS 179 PRECEDING)
    QUALIFY count(*) OVER slow = 180
)
SELECT symbol, ts, if(sma_60 > sma_180, 'buy', 'sell') AS side, price, sma_60, sma_180
FROM averaged
QUALIFY (sma_60 > sma_180) != lag(sma_60 > sma_180) OVER (PARTITION BY symbol ORDER BY ts)
