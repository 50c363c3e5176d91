SELECT row_number() OVER (ORDER BY transaction_code) AS id_type_transaction, transaction_code AS name_type_transacion
FROM flatten_transactions
WHERE transaction_code <> ''
GROUP BY transaction_code
