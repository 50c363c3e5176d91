-- The facts, with business keys.
SELECT *, CASE transaction_code WHEN 'buy' THEN amount WHEN 'sell' THEN -amount END AS signed_amount
FROM classified_transactions
WHERE message_id IS NULL AND reason IS NULL
