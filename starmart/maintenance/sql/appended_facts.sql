-- The facts that the feed adds to a warehouse, without id_transaction, which depends on how batches are cut.
SELECT message_id, date_id, customer_id, account_key AS account_id, symbol AS name_symbol,
       transaction_code AS name_type_transacion, amount, price, total, transaction_date
FROM classified_transactions
WHERE message_id IS NOT NULL AND reason IS NULL AND EXISTS (FROM load_proceeds)
