WITH claims AS (
    SELECT *
    FROM (SELECT unnest(accounts) AS account_id, customer_natural_key, changed_at, update_id FROM valid_updates)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT d.account_id, d.customer_natural_key AS old_owner_key, c.customer_natural_key AS new_owner_key,
       (SELECT count(*) FROM dim_accounts WHERE id_account = d.account_id) AS account_rows,
       (SELECT count(*) FROM trades t WHERE t.account_id = d.account_id) AS fact_rows
FROM account_directory d JOIN claims c ON c.account_id = d.account_id
WHERE d.account_key IS NOT NULL AND c.customer_natural_key <> d.customer_natural_key AND EXISTS (FROM load_proceeds)
