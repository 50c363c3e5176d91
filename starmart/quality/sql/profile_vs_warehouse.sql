SELECT *, raw_value = warehouse_value AS agrees
FROM (
    SELECT 'transactions' AS measure, (FROM declared_transactions) AS raw_value,
           (SELECT count(*) FROM trades) AS warehouse_value
    UNION ALL SELECT 'accounts', (FROM distinct_accounts), (SELECT count(*) FROM dim_accounts)
    UNION ALL SELECT 'multi_account_customers', (FROM raw_multi_account), (FROM multi_account_customers)
    UNION ALL SELECT 'gold_benefits', (FROM raw_tier_benefits), (SELECT count(*) FROM tier_benefits)
    UNION ALL SELECT 'codes', (SELECT count(*) FROM transaction_codes), (SELECT count(*) FROM dim_type_transactions)
    UNION ALL SELECT 'symbols', (SELECT count(*) FROM symbol_buy_sell_average), (SELECT count(*) FROM dim_symbol)
)
