SELECT count(*) FILTER (held > 1) AS clientes_con_mas_de_una_cuenta
FROM (SELECT count(*) AS held FROM dim_accounts GROUP BY customer_id)
