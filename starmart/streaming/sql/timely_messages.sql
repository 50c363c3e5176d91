-- The distinct feed messages whose trade time is within 24 hours of their arrival.
SELECT * FROM typed_transactions
WHERE transaction_date BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 24 HOURS
