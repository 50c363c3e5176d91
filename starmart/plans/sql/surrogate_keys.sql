SELECT row_number() OVER (ORDER BY src_ord, txn_pos) AS surrogate_key, src_ord, txn_pos, account_id
FROM flatten_transactions
