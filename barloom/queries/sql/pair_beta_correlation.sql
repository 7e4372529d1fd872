WITH moves AS (
    SELECT *, if(abs(lag(price_a) OVER pair) < 1e-8, 0, price_a / lag(price_a) OVER pair - 1) AS x,
        if(abs(lag(price_b) OVER pair) < 1e-8, 0, price_b / lag(price_b) OVER pair - 1) AS y
    FROM listed_pair_prices
    WINDOW pair AS (PARTITION BY coin_a, coin_b ORDER BY ts)
)
SELECT coin_a, coin_b, ts,
    CASE WHEN row_no < 5 THEN NULL WHEN 25 * var_pop(x) OVER short < 1e-8 THEN 0
        ELSE regr_slope(y, x) OVER short
    END AS beta,
    CASE WHEN row_no < 29 THEN NULL
        WHEN 900 * var_pop(price_a) OVER long * var_pop(price_b) OVER long < 1e-8 THEN 0
        ELSE corr(price_a, price_b) OVER long
    END AS correl
FROM moves
WINDOW short AS (PARTITION BY coin_a, coin_b ORDER BY ts ROWS 4 PRECEDING),
    long AS (PARTITION BY coin_a, coin_b ORDER BY ts ROWS 29 PRECEDING)
