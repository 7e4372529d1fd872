SELECT symbol, ts, top, bot, top - bot AS body, high - top AS upper_shadow,
    bot - low AS lower_shadow, high - low AS bar_range, if(close >= open, 1, -1) AS colour,
    if(row_no >= 10, avg(top - bot) OVER ten, NULL) AS usual_body,
    if(row_no >= 10, 0.1 * avg(high - low) OVER ten, NULL) AS tiny,
    if(row_no >= 10, avg(high - top + (bot - low)) OVER ten / 2, NULL) AS usual_shadow,
    if(row_no >= 5, 0.2 * avg(high - low) OVER five, NULL) AS near,
    if(row_no >= 5, 0.6 * avg(high - low) OVER five, NULL) AS far,
    if(row_no >= 5, 0.05 * avg(high - low) OVER five, NULL) AS level
FROM (SELECT *, greatest(open, close) AS top, least(open, close) AS bot FROM complete_bars)
WINDOW ten AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
    five AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
