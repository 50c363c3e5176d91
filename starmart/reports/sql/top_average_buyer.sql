WITH buyers AS (
    SELECT customer_id AS id_customer, count(*) AS buy_count, avg(coalesce(total, amount)) AS mean_value
    FROM trades
    WHERE transaction_code = 'buy'
    GROUP BY ALL
)
SELECT username, buy_count, mean_value
FROM buyers JOIN dim_customers USING (id_customer)
WHERE buy_count BETWEEN 10 AND 20
ORDER BY mean_value DESC, id_customer
LIMIT 1
