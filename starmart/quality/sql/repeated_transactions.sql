SELECT src_ord, txn_pos, account_id, transaction_date, transaction_code, symbol, amount,
       count(*) OVER identical AS copies
FROM trades
WINDOW identical AS (PARTITION BY account_id, transaction_date, transaction_code, symbol, amount, price, total)
QUALIFY copies > 1 AND row_number() OVER (identical ORDER BY src_ord, txn_pos) = 1
