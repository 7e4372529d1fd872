-- Every time at which any coin has a price, numbered from 0.
SELECT ts, row_number() OVER (ORDER BY ts) - 1 AS row_no
FROM (SELECT DISTINCT ts FROM merged_bars WHERE open IS NOT NULL)
