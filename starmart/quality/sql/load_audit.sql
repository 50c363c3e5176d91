WITH counted AS (
    SELECT 'dim_customers' AS table_name,
           CASE WHEN src_ord IN (SELECT src_ord FROM dedup_first) THEN 'loaded'
                WHEN username <> '' AND name <> '' THEN 'duplicate'
                ELSE 'missing_identity' END AS outcome
    FROM customer_docs
    UNION ALL SELECT 'dim_accounts', if(account_id IN (SELECT account_id FROM account_owner), 'loaded', 'no_owner')
              FROM account_docs
    UNION ALL SELECT 'fact_transactions', coalesce(reason, 'loaded')
              FROM classified_transactions WHERE message_id IS NULL
    UNION ALL SELECT 'dim_dates', 'loaded' FROM dim_dates
    UNION ALL SELECT 'dim_dates', reason FROM rejected_transactions WHERE reason = 'bad_date'
),
lines AS (
    SELECT 'dim_customers' AS table_name, unnest(['loaded', 'duplicate', 'missing_identity']) AS outcome
    UNION ALL SELECT 'dim_accounts', unnest(['loaded', 'no_owner'])
    UNION ALL SELECT 'fact_transactions',
              unnest(['loaded', 'bad_date', 'bad_measure', 'no_owner', 'no_account', 'no_code'])
    UNION ALL SELECT 'dim_dates', unnest(['loaded', 'bad_date'])
)
SELECT table_name, outcome, count(counted.outcome) AS row_count
FROM lines LEFT JOIN counted USING (table_name, outcome)
GROUP BY ALL
