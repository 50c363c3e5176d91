SELECT src_ord, txn_pos, date_id, customer_id, account_key AS account_id, symbol, amount, price, total,
       transaction_code, transaction_date
FROM trades
