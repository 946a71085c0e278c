-- Raw readings with their parsed time.
SELECT *, CASE WHEN utc_settlement_datetime SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d' THEN CASE dataset
    WHEN 'train' THEN try_strptime(utc_settlement_datetime, '%m/%d/%Y %H:%M')
    WHEN 'test' THEN try_strptime(utc_settlement_datetime, '%d/%m/%Y %H:%M') END END AS ts
FROM site_readings
