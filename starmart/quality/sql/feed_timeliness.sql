SELECT received_at::DATE AS arrival_day, count(DISTINCT message_id) AS messages, count(*) - messages AS redeliveries,
       count(DISTINCT message_id) FILTER (instant IS NULL) AS undated,
       count(DISTINCT message_id) FILTER (instant < received_at - INTERVAL 24 HOURS) AS late,
       count(DISTINCT message_id) FILTER (instant > received_at + INTERVAL 24 HOURS) AS early
FROM trade_feed LEFT JOIN parsed_dates ON date_text = date_json
GROUP BY 1
