WITH claims AS (
    SELECT account_id, customer_natural_key AS owner_key
    FROM (SELECT unnest(accounts) AS account_id, customer_natural_key, changed_at, update_id FROM valid_updates)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
),
judged AS (
    SELECT *, CASE WHEN owner_key IS NULL THEN 'no_owner'
                   WHEN NOT EXISTS (FROM account_docs a WHERE a.account_id = t.account_id) THEN 'no_account'
                   WHEN coalesce(transaction_code, '') = '' THEN 'no_code'
                   ELSE 'loaded' END AS outcome
    FROM classified_transactions t LEFT JOIN claims USING (account_id)
    WHERE message_id IS NULL AND reason = 'no_owner' AND EXISTS (FROM load_proceeds)
)
SELECT src_ord, txn_pos, account_id, owner_key, outcome,
       CASE WHEN outcome = 'loaded'
            THEN (SELECT count(*) FROM trades) + row_number() OVER (PARTITION BY outcome ORDER BY src_ord, txn_pos)
       END AS id_transaction,
       CASE WHEN outcome = 'loaded' THEN amount END AS amount,
       CASE WHEN outcome = 'loaded' THEN transaction_date END AS transaction_date
FROM judged
