-- The merged bars that have all five fields, numbered from 0 per coin.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS row_no
FROM merged_bars
WHERE complete
