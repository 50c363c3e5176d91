SELECT symbol, transaction_code,
       row_number() OVER (PARTITION BY symbol, transaction_code ORDER BY count(*) DESC, customer_id)::INTEGER AS place,
       customer_natural_key, count(*) AS fact_count, sum(amount) AS amount_sum
FROM share_trades
GROUP BY symbol, transaction_code, customer_id, customer_natural_key
QUALIFY place <= 5
