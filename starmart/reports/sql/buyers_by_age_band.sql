SELECT age_band AS rango_etario, count(*) AS cantidad_clientes
FROM customer_age_bands
WHERE customer_id IN (SELECT customer_id FROM trades WHERE symbol = 'amzn' AND transaction_code = 'buy')
GROUP BY ALL
