WITH written AS (
    SELECT 'transaction' AS origin, src_ord, txn_pos, date_json AS date_text FROM flatten_transactions
    UNION ALL
    SELECT 'birthdate', src_ord, 0, birthdate_json FROM customer_docs
)
SELECT origin, src_ord, txn_pos,
       CASE WHEN date_text IS NULL THEN 'missing' ELSE coalesce(date_form, 'invalid') END AS date_form,
       instant
FROM written LEFT JOIN parsed_dates USING (date_text)
