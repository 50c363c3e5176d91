WITH holders AS (
    SELECT id_customer, tier,
           id_customer IN (SELECT customer_id FROM dim_accounts GROUP BY ALL HAVING count(*) > 1) AS has_several
    FROM dim_customers
)
SELECT tier, count(DISTINCT id_customer) AS customer_count,
       count(DISTINCT id_customer) FILTER (has_several) AS multi_account_count,
       multi_account_count / customer_count AS multi_account_share,
       count(DISTINCT customer_id) AS trading_customers, count(amount) AS fact_count, avg(amount) AS mean_amount
FROM holders LEFT JOIN trades ON customer_id = id_customer
GROUP BY tier
