WITH averages AS (
    SELECT symbol, ts, period,
        if(count(price) OVER recent = period, avg(price) OVER recent, NULL) AS mean
    FROM (SELECT *, unnest([5, 10, 60, 180]) AS period FROM aligned_panel)
    WINDOW recent AS (PARTITION BY symbol, period ORDER BY ts ROWS period - 1 PRECEDING)
), signals AS (
    SELECT symbol, ts, quick.period AS fast, steady.period AS slow, coalesce(ret_1, 0) AS r,
        coalesce(quick.mean > steady.mean, false) AS holds,
        lag(holds) OVER (PARTITION BY symbol, fast, slow ORDER BY ts) AS held
    FROM averages AS quick
    JOIN averages AS steady USING (symbol, ts)
    JOIN returns_and_differences USING (symbol, ts)
    WHERE quick.period < steady.period
), results AS (
    SELECT symbol, fast, slow, split, count(*) FILTER (holds AND NOT held) AS n_buys,
        product(1 + if(held, r, 0)) - 1 AS compound_return, product(1 + r) - 1 AS hold_return
    FROM signals
    JOIN split_times USING (ts)
    GROUP BY ALL
), best AS (
    SELECT DISTINCT ON (symbol) symbol, fast, slow, true AS chosen
    FROM results
    WHERE split = 'train'
    ORDER BY round(compound_return, 9) DESC, fast, slow
)
SELECT * REPLACE (coalesce(chosen, false) AS chosen)
FROM results
LEFT JOIN best USING (symbol, fast, slow)
