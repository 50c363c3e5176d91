SELECT round((avg(amount) FILTER (transaction_code = 'buy'))::DECIMAL(38, 9), 2)::DOUBLE AS promedio_compra,
       round((avg(amount) FILTER (transaction_code = 'sell'))::DECIMAL(38, 9), 2)::DOUBLE AS promedio_venta
FROM trades
