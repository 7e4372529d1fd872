-- Every raw row with its texts read as finite decimal numbers.
SELECT coin AS symbol, epoch_ms(open_time) AS ts, epoch_ms(close_time) AS close_ts,
    numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
    numbers[5] AS volume, number_of_trades::DOUBLE AS trades, feed_id, loaded_at
FROM (
    SELECT *, list_transform(
        [open_price, high_price, low_price, close_price, volume],
        lambda given: CASE
            WHEN regexp_full_match(given, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(given AS DOUBLE))
            THEN try_cast(given AS DOUBLE)
        END
    ) AS numbers
    FROM raw_bars
)
