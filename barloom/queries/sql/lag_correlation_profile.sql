WITH wanted AS (
    SELECT *, unnest(range(-2880, 2881, 64))::INT AS lag
    FROM (SELECT DISTINCT * FROM coin_pairs)
    WHERE coin_a IN (SELECT symbol FROM aligned_panel)
        AND coin_b IN (SELECT symbol FROM aligned_panel)
), shifted AS (
    SELECT coin_a, coin_b, lag, price_a, row_no - lag AS row_no
    FROM wanted
    JOIN listed_pair_prices USING (coin_a, coin_b)
), measured AS (
    SELECT coin_a, coin_b, lag, count(*) AS n_rows, corr(shifted.price_a, price_b) AS corr
    FROM shifted
    JOIN listed_pair_prices USING (coin_a, coin_b, row_no)
    GROUP BY ALL
)
SELECT coin_a, coin_b, lag, coalesce(n_rows, 0) AS n_rows, if(isfinite(corr), corr, NULL) AS corr
FROM wanted
LEFT JOIN measured USING (coin_a, coin_b, lag)
