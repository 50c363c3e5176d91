WITH holdings AS (
    SELECT customer_id, count(account_key) AS accounts, sum(limit_budget) AS limits FROM account_directory GROUP BY ALL
)
SELECT c.customer_natural_key, c.tier, coalesce(accounts, 0) AS account_count, coalesce(limits, 0) AS limit_sum,
       count(t.amount) AS fact_count,
       count(*) FILTER (transaction_code = 'buy') AS buy_count,
       count(*) FILTER (transaction_code = 'sell') AS sell_count,
       coalesce(sum(total) FILTER (transaction_code = 'buy'), 0) AS buy_total,
       coalesce(sum(total) FILTER (transaction_code = 'sell'), 0) AS sell_total,
       count(DISTINCT symbol) AS symbol_count, min(transaction_date) AS first_trade, max(transaction_date) AS last_trade
FROM dim_customers c
LEFT JOIN holdings h ON h.customer_id = c.id_customer
LEFT JOIN trades t ON t.customer_id = c.id_customer
GROUP BY ALL
