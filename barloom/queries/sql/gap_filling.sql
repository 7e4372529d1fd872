SELECT symbol, ts, price, filled,
    CASE WHEN price IS NOT NULL OR next_price IS NULL THEN filled
        ELSE filled + (next_price - filled) * (row_no - last_row) / (next_row - last_row)
    END AS interpolated,
    row_no - last_row AS gap_rows
FROM (
    SELECT *, last_value(price IGNORE NULLS) OVER earlier AS filled,
        first_value(price IGNORE NULLS) OVER later AS next_price,
        max(row_no) FILTER (price IS NOT NULL) OVER earlier AS last_row,
        min(row_no) FILTER (price IS NOT NULL) OVER later AS next_row
    FROM aligned_panel
    WINDOW earlier AS (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING),
        later AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
