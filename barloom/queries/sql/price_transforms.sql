SELECT symbol, ts, (open + high + low + close) / 4 AS avg_price, (high + low) / 2 AS med_price,
    (high + low + close) / 3 AS typ_price, (high + low + 2 * close) / 4 AS wcl_price,
    high + low AS high_plus_low, high - low AS high_minus_low, close * volume AS close_times_volume,
    x, if(abs(x) <= 1, acos(x), NULL) AS x_acos, if(abs(x) <= 1, asin(x), NULL) AS x_asin,
    atan(x) AS x_atan, cos(x) AS x_cos, sin(x) AS x_sin, tan(x) AS x_tan,
    if(isfinite(cosh(x)), cosh(x), NULL) AS x_cosh, if(isfinite(sinh(x)), sinh(x), NULL) AS x_sinh,
    tanh(x) AS x_tanh, if(isfinite(exp(x)), exp(x), NULL) AS x_exp,
    ceil(close) AS close_ceil, floor(close) AS close_floor,
    if(close > 0, ln(close), NULL) AS close_ln, if(close > 0, log10(close), NULL) AS close_log10,
    if(close >= 0, sqrt(close), NULL) AS close_sqrt
FROM (SELECT *, (close - open) / nullif(high - low, 0) AS x FROM complete_bars)
