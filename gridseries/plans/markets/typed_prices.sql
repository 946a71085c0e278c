-- Day-ahead rows with their parsed time and price.
SELECT *, CASE WHEN date_time SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d'
               THEN try_strptime(date_time, '%d/%m/%Y %H:%M') END AS ts,
    CASE WHEN trim(price_text) SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' AND isfinite(try_cast(price_text AS DOUBLE))
         THEN try_cast(price_text AS DOUBLE) END AS price
FROM day_ahead_prices
