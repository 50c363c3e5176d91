SELECT symbol, date_trunc('hour', transaction_date) AS hour_start, count(*) AS trade_count,
       sum(if(transaction_code = 'buy', amount, 0)) AS buy_amount,
       sum(if(transaction_code = 'sell', amount, 0)) AS sell_amount
FROM timely_messages
WHERE bad_field IS NULL AND symbol IS NOT NULL AND transaction_code IN ('buy', 'sell')
GROUP BY ALL
