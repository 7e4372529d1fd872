SELECT list_id, ts, list(symbol ORDER BY symbol) AS symbols, list(price ORDER BY symbol) AS prices,
    list(volume ORDER BY symbol) AS volumes, list(trades ORDER BY symbol) AS trades,
    bool_and(price + volume + trades IS NOT NULL) AS complete
FROM (SELECT DISTINCT list_id, coin AS symbol FROM watchlists)
JOIN aligned_panel USING (symbol)
GROUP BY list_id, ts
