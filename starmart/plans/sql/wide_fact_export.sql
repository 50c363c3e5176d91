SELECT id_transaction, transaction_date,
       year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       transaction_code, name_symbol, amount, price, total, id_account, limit_budget,
       customer_natural_key, tier, birthdate
FROM fact_transactions f
JOIN dim_accounts ON id_account_unique = f.account_id
JOIN dim_customers ON id_customer = f.customer_id
LEFT JOIN dim_symbol ON id_symbol = f.symbol_id
