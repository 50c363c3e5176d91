WITH messages AS (SELECT * FROM classified_transactions WHERE message_id IS NOT NULL),
checks AS (
    SELECT 'stored' AS scope, 'account_customer' AS relation, count(customer_id) AS checked,
           count(*) FILTER (customer_id IN (SELECT id_customer FROM dim_customers)) AS found FROM dim_accounts
    UNION ALL SELECT 'stored', 'fact_date', count(date_id),
           count(*) FILTER (date_id IN (SELECT id_date FROM dim_dates)) FROM fact_transactions
    UNION ALL SELECT 'stored', 'fact_customer', count(customer_id),
           count(*) FILTER (customer_id IN (SELECT id_customer FROM dim_customers)) FROM fact_transactions
    UNION ALL SELECT 'stored', 'fact_account', count(account_id),
           count(*) FILTER (account_id IN (SELECT id_account_unique FROM dim_accounts)) FROM fact_transactions
    UNION ALL SELECT 'stored', 'fact_type', count(type_transaction_id),
           count(*) FILTER (type_transaction_id IN (SELECT id_type_transaction FROM dim_type_transactions))
           FROM fact_transactions
    UNION ALL SELECT 'stored', 'fact_symbol', count(symbol_id),
           count(*) FILTER (symbol_id IN (SELECT id_symbol FROM dim_symbol)) FROM fact_transactions
    UNION ALL SELECT 'incoming', 'fact_date', count(date_id),
           count(*) FILTER (date_id IN (SELECT id_date FROM dim_dates)) FROM messages
    UNION ALL SELECT 'incoming', 'fact_customer', count(account_id), count(customer_id) FROM messages
    UNION ALL SELECT 'incoming', 'fact_account', count(account_id), count(account_key) FROM messages
    UNION ALL SELECT 'incoming', 'fact_type', count(nullif(transaction_code, '')),
           count(*) FILTER (transaction_code IN (SELECT name_type_transacion FROM dim_type_transactions)) FROM messages
    UNION ALL SELECT 'incoming', 'fact_symbol', count(symbol),
           count(*) FILTER (symbol IN (SELECT name_symbol FROM dim_symbol)) FROM messages
)
-- After an aborted load the tables are empty: nothing is stored, and nothing incoming has a parent.
SELECT scope, relation,
       CASE WHEN scope = 'incoming' OR built THEN checked ELSE 0 END AS checked_rows,
       checked_rows - CASE WHEN built THEN found ELSE 0 END AS orphan_rows
FROM (SELECT *, EXISTS (FROM load_proceeds) AS built FROM checks)
