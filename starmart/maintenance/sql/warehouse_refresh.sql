WITH people AS (SELECT * FROM described_customers WHERE customer_natural_key IS NOT NULL),
owned AS (SELECT account_id FROM account_docs WHERE account_id IN (SELECT unnest(accounts) FROM people)),
grown AS (
    SELECT 'dim_dates' AS table_name, count(DISTINCT transaction_date::DATE) AS rows_after FROM typed_transactions
    UNION ALL SELECT 'dim_symbol', count(DISTINCT symbol) FROM typed_transactions
    UNION ALL SELECT 'dim_type_transactions', count(DISTINCT nullif(transaction_code, '')) FROM typed_transactions
    UNION ALL SELECT 'dim_customers', count(DISTINCT customer_natural_key) FROM people
    UNION ALL SELECT 'dim_accounts', count(*) FROM owned
    UNION ALL SELECT 'fact_transactions', count(*) FROM typed_transactions
              WHERE transaction_date IS NOT NULL AND bad_field IS NULL AND transaction_code <> ''
                AND account_id IN (FROM owned)
)
SELECT table_name, row_count AS rows_before, rows_after FROM build_warehouse JOIN grown USING (table_name)
