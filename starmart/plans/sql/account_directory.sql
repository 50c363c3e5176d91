-- Every owned account id with its owner, and with its last dimension row if it has one.
SELECT o.account_id, c.id_customer AS customer_id, c.customer_natural_key,
       a.id_account_unique AS account_key, a.limit_budget
FROM account_owner o
JOIN dim_customers c USING (customer_natural_key)
LEFT JOIN dim_accounts a ON a.id_account = o.account_id
QUALIFY row_number() OVER (PARTITION BY o.account_id ORDER BY a.id_account_unique DESC) = 1
