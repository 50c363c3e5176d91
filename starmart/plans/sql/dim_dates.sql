WITH days AS (
    SELECT DISTINCT transaction_date::DATE AS full_date
    FROM typed_transactions
    WHERE message_id IS NULL AND transaction_date IS NOT NULL
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS id_date, full_date,
       day(full_date)::INTEGER AS day, month(full_date)::INTEGER AS month, year(full_date)::INTEGER AS year
FROM days
