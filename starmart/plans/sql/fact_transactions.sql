SELECT row_number() OVER (ORDER BY src_ord, txn_pos) AS id_transaction,
       date_id, customer_id, account_key AS account_id, id_type_transaction AS type_transaction_id,
       id_symbol AS symbol_id, amount, price, total, transaction_code, transaction_date
FROM trades
JOIN dim_type_transactions ON name_type_transacion = transaction_code
LEFT JOIN dim_symbol ON name_symbol = symbol
