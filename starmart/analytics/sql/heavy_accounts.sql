SELECT account_id, count(*) AS estimated_transactions, (sum(count(*)) OVER ())::BIGINT AS all_transactions
FROM flatten_transactions
WHERE account_id IS NOT NULL
GROUP BY account_id
QUALIFY estimated_transactions * 1000 >= all_transactions
