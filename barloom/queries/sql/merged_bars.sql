SELECT symbol, ts, avg(open) AS open, avg(high) AS high, avg(low) AS low, avg(close) AS close,
    avg(volume) AS volume, avg(trades) AS trades, count(*) AS copies,
    least(count(open), count(high), count(low), count(close), count(volume)) > 0 AS complete
FROM parsed_bars
WHERE symbol IS NOT NULL AND ts IS NOT NULL
GROUP BY symbol, ts
