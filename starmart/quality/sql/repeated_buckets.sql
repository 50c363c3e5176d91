SELECT min(src_ord) AS first_src_ord, account_id, count(*) AS copies,
       (count(*) - 1) * len(transactions) AS surplus_transactions
FROM transaction_docs
WHERE len(transactions) > 0
GROUP BY account_id, transactions
HAVING count(*) > 1
