SELECT transaction_code, count(*) OVER () AS distinct_codes
FROM flatten_transactions
WHERE transaction_code <> ''
GROUP BY transaction_code
