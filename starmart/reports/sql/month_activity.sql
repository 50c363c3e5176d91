SELECT round(avg(amount)::DECIMAL(38, 9), 2)::DOUBLE AS promedio_monto_junio, count(*) AS numero_transacciones_junio
FROM trades
WHERE month(transaction_date) = 6
