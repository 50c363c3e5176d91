SELECT src_ord, account_id, customer_id, account_key
FROM transaction_docs LEFT JOIN account_directory USING (account_id)
