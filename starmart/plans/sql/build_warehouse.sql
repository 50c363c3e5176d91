SELECT *
FROM (
    SELECT 'dim_dates' AS table_name, count(*) AS row_count, min(id_date) AS min_key, max(id_date) AS max_key
    FROM dim_dates
    UNION ALL SELECT 'dim_symbol', count(*), min(id_symbol), max(id_symbol) FROM dim_symbol
    UNION ALL SELECT 'dim_type_transactions', count(*), min(id_type_transaction), max(id_type_transaction)
              FROM dim_type_transactions
    UNION ALL SELECT 'dim_customers', count(*), min(id_customer), max(id_customer) FROM dim_customers
    UNION ALL SELECT 'dim_accounts', count(*), min(id_account_unique), max(id_account_unique) FROM dim_accounts
    UNION ALL SELECT 'fact_transactions', count(*), min(id_transaction), max(id_transaction) FROM fact_transactions
)
WHERE EXISTS (FROM load_proceeds)
