SELECT row_number() OVER (ORDER BY symbol) AS id_symbol, symbol AS name_symbol
FROM flatten_transactions
WHERE symbol <> ''
GROUP BY symbol
