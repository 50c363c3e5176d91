-- Every account id on every valid customer document.
SELECT *
FROM (
    SELECT unnest(accounts) AS account_id, username || '_' || name AS customer_natural_key, src_ord
    FROM customer_docs
    WHERE username <> '' AND name <> ''
)
WHERE account_id IS NOT NULL
