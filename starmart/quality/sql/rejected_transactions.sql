SELECT src_ord, txn_pos, w.account_id, reason, w.date_json, w.amount, w.price, w.total, w.transaction_code, w.symbol
FROM flatten_transactions w JOIN classified_transactions USING (src_ord, txn_pos)
WHERE reason IS NOT NULL
