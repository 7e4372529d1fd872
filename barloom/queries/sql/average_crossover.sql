WITH averaged AS (
    SELECT symbol, ts,
        if(count(price) OVER fast = 60, avg(price) OVER fast, NULL) AS sma_60,
        if(count(price) OVER slow = 180, avg(price) OVER slow, NULL) AS sma_180
    FROM aligned_panel
    WINDOW fast AS (PARTITION BY symbol ORDER BY ts ROWS 59 PRECEDING),
        slow AS (PARTITION BY symbol ORDER BY ts ROWS 179 PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 1440
), states AS (
    SELECT *, (sma_60 > sma_180)::INT AS cross_num,
        lag((sma_60 > sma_180)::INT) OVER (PARTITION BY symbol ORDER BY ts) AS prior
    FROM averaged
)
SELECT *, coalesce(prior = 0 AND cross_num = 1, false) AS signal_buy,
    coalesce(prior = 1 AND cross_num = 0, false) AS signal_sell
FROM states
