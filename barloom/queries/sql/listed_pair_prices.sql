-- Both prices of each listed pair at the times when both exist, numbered from 0.
SELECT coin_a, coin_b, a.ts, a.price AS price_a, b.price AS price_b,
    row_number() OVER (PARTITION BY coin_a, coin_b ORDER BY a.ts) - 1 AS row_no
FROM (SELECT DISTINCT * FROM coin_pairs)
JOIN aligned_panel AS a ON a.symbol = coin_a AND a.price IS NOT NULL
JOIN aligned_panel AS b ON b.symbol = coin_b AND b.price IS NOT NULL AND b.ts = a.ts
