-- The axis times that belong to a split.
SELECT ts, CASE
        WHEN ts >= (SELECT holdout_start FROM split_bounds) THEN 'holdout'
        WHEN ts >= (SELECT test_start FROM split_bounds) THEN 'test'
        ELSE 'train'
    END AS split
FROM time_axis
WHERE ts >= (SELECT train_start FROM split_bounds)
