SELECT src_ord, txn_pos::INTEGER AS txn_pos, account_id,
       t.date_json, t.amount, t.price, t.total, t.transaction_code, t.symbol, t.quantity
FROM (
    SELECT src_ord, account_id, unnest(transactions) AS t, generate_subscripts(transactions, 1) - 1 AS txn_pos
    FROM transaction_docs
)
