-- The distinct customer updates that name a customer.
SELECT * FROM described_customers WHERE update_id IS NOT NULL AND customer_natural_key IS NOT NULL
