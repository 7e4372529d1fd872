WITH rows AS (
    SELECT symbol, ts, return_period AS period, list_sort(centres) AS centres,
        CASE return_period
            WHEN 1 THEN ret_1 WHEN 5 THEN ret_5 WHEN 10 THEN ret_10 WHEN 60 THEN ret_60 ELSE ret_180
        END AS ret
    FROM returns_and_differences
    JOIN stored_centres ON coin = symbol
), measured AS (
    SELECT *, list_transform(centres, lambda centre: abs(ret - centre)) AS distances FROM rows
)
SELECT symbol, ts, period, ret,
    if(ret IS NULL, NULL, list_position(distances, list_min(distances))) AS class_no,
    centres[class_no] AS centre
FROM measured
