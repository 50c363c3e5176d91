SELECT account_id, transaction_date::DATE AS trade_day, customer_natural_key,
       count(*) AS buy_count, sum(total) AS buy_total, limit_budget
FROM trades
WHERE transaction_code = 'buy' AND total > 0
GROUP BY account_id, trade_day, customer_natural_key, limit_budget
HAVING buy_total > limit_budget
