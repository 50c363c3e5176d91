SELECT src_ord, txn_pos, account_id, symbol, transaction_date, signed_amount,
       sum(signed_amount) OVER (PARTITION BY account_id, symbol ORDER BY transaction_date, src_ord, txn_pos)
           AS position_after
FROM share_trades
