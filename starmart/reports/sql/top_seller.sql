WITH sellers AS (
    SELECT customer_id AS id_customer, count(*) AS sell_count FROM trades WHERE transaction_code = 'sell' GROUP BY ALL
)
SELECT name_customer, sell_count
FROM sellers JOIN dim_customers USING (id_customer)
ORDER BY sell_count DESC, id_customer
LIMIT 1
