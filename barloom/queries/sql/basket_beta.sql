WITH levels AS (
    SELECT symbol, ts, filled, avg(price) OVER (PARTITION BY ts) AS basket FROM gap_filling
), moves AS (
    SELECT *,
        if(abs(lag(basket) OVER coin) < 1e-8, 0 * basket, basket / lag(basket) OVER coin - 1) AS x,
        if(abs(lag(filled) OVER coin) < 1e-8, 0 * filled, filled / lag(filled) OVER coin - 1) AS y
    FROM levels
    WINDOW coin AS (PARTITION BY symbol ORDER BY ts)
), sums AS (
    SELECT *, count(x * y) OVER recent AS n,
        60 * sum(x * y) OVER recent - sum(x) OVER recent * sum(y) OVER recent AS joint,
        60 * sum(x * x) OVER recent - sum(x) OVER recent * sum(x) OVER recent AS spread
    FROM moves
    WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 59 PRECEDING)
)
SELECT symbol, ts, basket, if(n = 60, if(abs(spread) < 1e-8, 0, joint / spread), NULL) AS beta_avg
FROM sums
