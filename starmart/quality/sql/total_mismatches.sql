SELECT src_ord, txn_pos, account_id, amount, price, total, amount * price AS expected_total
FROM trades
WHERE abs(total - amount * price) > 0.01
