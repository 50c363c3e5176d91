WITH judged AS (
    SELECT 'customers' AS collection_name, w.src_ord, w.username, w.name, w.birthdate_json,
           CASE WHEN k.src_ord IS NULL THEN 'missing_identity'
                WHEN k.src_ord < w.src_ord THEN 'duplicate'
                WHEN d.birthdate IS NULL AND w.birthdate_json NOT IN ('', 'null', 'false', '0', '""', '[]', '{}')
                THEN 'bad_birthdate' END AS reason,
           nullif(k.src_ord, w.src_ord) AS kept_src_ord
    FROM customer_docs w
    JOIN described_customers d ON d.src_ord = w.src_ord
    LEFT JOIN dedup_first k ON k.customer_natural_key = d.customer_natural_key
    UNION ALL BY NAME
    SELECT 'accounts' AS collection_name, src_ord, account_id, 'no_owner' AS reason
    FROM account_docs ANTI JOIN account_owner USING (account_id)
)
SELECT collection_name, src_ord, reason, reason <> 'bad_birthdate' AS skipped, username, name, birthdate_json,
       account_id, kept_src_ord
FROM judged
WHERE reason IS NOT NULL
