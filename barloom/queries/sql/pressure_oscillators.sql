WITH bars AS (
    SELECT *, (high + low + close) / 3 AS typical,
        lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS previous
    FROM complete_bars
), frames AS (
    SELECT *, (list(typical) OVER recent)[-14:] AS typicals,
        list(close - least(low, previous)) OVER recent AS pressures,
        list(greatest(high - low, abs(high - previous), abs(low - previous))) OVER recent AS spans
    FROM bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 27 PRECEDING)
), parts AS (
    SELECT *, list_avg(typicals) AS mean, list_transform(
        [7, 14, 28],
        lambda n:
            if(list_sum(spans[-n:]) < 1e-8, 0, list_sum(pressures[-n:]) / list_sum(spans[-n:]))
    ) AS shares
    FROM frames
)
SELECT symbol, ts,
    CASE WHEN row_no < 13 THEN NULL WHEN list_min(typicals) = list_max(typicals) THEN 0
        ELSE (typical - mean)
            / (0.015 * list_avg(list_transform(typicals, lambda t: abs(t - mean))))
    END AS cci,
    if(row_no >= 28, 100 * (4 * shares[1] + 2 * shares[2] + shares[3]) / 7, NULL) AS ultosc,
    if(high - low < 1e-8, 0, (close - open) / (high - low)) AS bop
FROM parts
