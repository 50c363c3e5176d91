SELECT month(transaction_date)::INTEGER AS month, count(*) AS fact_count, count(DISTINCT customer_id) AS customer_count,
       avg(amount) AS mean_amount, count(*) / (SELECT count(*) FROM trades) AS fact_share
FROM trades
GROUP BY 1
