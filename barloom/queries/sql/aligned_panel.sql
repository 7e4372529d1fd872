SELECT symbol, ts, row_no, open AS price, volume, trades
FROM (
    SELECT symbol, unnest(range((SELECT count(*) FROM time_axis))) AS row_no
    FROM (SELECT DISTINCT symbol FROM merged_bars WHERE open IS NOT NULL AND symbol LIKE '%USDT')
)
JOIN time_axis USING (row_no)
LEFT JOIN merged_bars USING (symbol, ts)
