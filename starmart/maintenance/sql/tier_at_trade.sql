SELECT message_id, m.customer_natural_key, transaction_date, tier
FROM classified_transactions m
JOIN tier_history h
    ON h.customer_natural_key = m.customer_natural_key
   AND coalesce(valid_from <= transaction_date, true) AND coalesce(transaction_date < valid_to, true)
WHERE message_id IS NOT NULL AND reason IS NULL
