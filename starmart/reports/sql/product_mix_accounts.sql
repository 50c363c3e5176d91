SELECT count(*) AS cuentas_con_tres_productos_y_commodity
FROM account_docs JOIN account_owner USING (account_id)
WHERE len(products) = 3 AND list_contains(products, 'Commodity')
