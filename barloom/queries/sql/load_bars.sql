SELECT symbol, ts, close_ts, open, high, low, close, volume, trades
FROM parsed_bars
WHERE symbol IS NOT NULL AND ts >= TIMESTAMP '2022-04-01'
