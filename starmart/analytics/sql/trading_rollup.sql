SELECT (3 - grouping(symbol) - grouping(transaction_code) - grouping(year))::INTEGER AS depth,
       symbol, transaction_code, year, count(*) AS fact_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS amount_sum, avg(amount) AS mean_amount, sum(total) AS total_sum
FROM (SELECT *, year(transaction_date)::INTEGER AS year FROM trades)
GROUP BY ROLLUP (symbol, transaction_code, year)
HAVING count(*) > 0
