-- Bucketed transactions and feed messages with their account's keys, and the reason if they are no facts.
SELECT *,
       strftime(transaction_date, '%Y%m%d')::INTEGER AS date_id,
       CASE WHEN transaction_date IS NULL THEN 'bad_date'
            WHEN bad_field IS NOT NULL THEN 'bad_measure'
            WHEN customer_id IS NULL THEN 'no_owner'
            WHEN account_key IS NULL THEN 'no_account'
            WHEN coalesce(transaction_code, '') = '' THEN 'no_code' END AS reason
FROM typed_transactions LEFT JOIN account_directory USING (account_id)
