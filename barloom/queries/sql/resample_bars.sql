SELECT symbol, width, time_bucket(to_minutes(width), bars.ts) AS ts,
    first(open ORDER BY bars.ts) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY bars.ts) AS close, sum(volume) AS volume,
    sum(coalesce(trades, 0)) AS trades, count(*) AS n_bars
FROM (SELECT *, unnest([5, 60, 1440]) AS width FROM complete_bars) AS bars
GROUP BY 1, 2, 3
