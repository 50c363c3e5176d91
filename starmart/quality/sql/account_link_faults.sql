WITH ids AS (
    SELECT account_id FROM account_listings
    UNION SELECT account_id FROM account_docs
    UNION SELECT account_id FROM transaction_docs
),
links AS (
    SELECT account_id,
           (SELECT count(DISTINCT l.customer_natural_key) FROM account_listings l WHERE l.account_id = ids.account_id)
               AS listing_customers,
           (SELECT count(*) FROM account_docs a WHERE a.account_id = ids.account_id) AS account_documents,
           (SELECT count(*) FROM transaction_docs t WHERE t.account_id = ids.account_id) AS transaction_documents,
           o.customer_natural_key AS owner_key
    FROM ids LEFT JOIN account_owner o USING (account_id)
)
SELECT * FROM links WHERE account_id IS NOT NULL AND (listing_customers <> 1 OR account_documents <> 1)
