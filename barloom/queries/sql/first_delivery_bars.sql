SELECT symbol, ts, loaded_at, feed_id, open, close, volume,
    count(*) OVER (PARTITION BY symbol, ts) - 1 AS dropped
FROM parsed_bars
WHERE symbol IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, ts
    ORDER BY loaded_at, feed_id, open NULLS LAST, close NULLS LAST, volume NULLS LAST
) = 1
