WITH pairs AS (
    SELECT DISTINCT one.coin AS coin_a, other.coin AS coin_b
    FROM watchlists AS one
    JOIN watchlists AS other ON one.list_id = other.list_id AND one.coin < other.coin
), train AS (
    SELECT * FROM aligned_panel JOIN split_times USING (ts) WHERE split = 'train' AND price NOTNULL
), shared AS (
    SELECT coin_a, coin_b, a.price AS price_a, b.price AS price_b,
        row_number() OVER (PARTITION BY coin_a, coin_b ORDER BY a.ts) AS row_no
    FROM pairs
    JOIN train AS a ON a.symbol = coin_a
    JOIN train AS b ON b.symbol = coin_b AND b.ts = a.ts
), shifted AS (
    SELECT coin_a, coin_b, price_a, lag, row_no - lag AS row_no
    FROM (SELECT *, unnest(range(-2880, 2881, 640))::INT AS lag FROM shared)
), best AS (
    SELECT coin_a, coin_b, lag, corr(shifted.price_a, price_b) AS corr
    FROM shifted
    JOIN shared USING (coin_a, coin_b, row_no)
    GROUP BY coin_a, coin_b, lag
    HAVING isfinite(corr)
    QUALIFY corr >= max(corr) OVER (PARTITION BY coin_a, coin_b) - 1e-9
)
SELECT if(lag < 0, coin_a, coin_b) AS leader, if(lag < 0, coin_b, coin_a) AS follower,
    abs(lag) AS lag, corr
FROM (SELECT DISTINCT ON (coin_a, coin_b) * FROM best ORDER BY lag)
