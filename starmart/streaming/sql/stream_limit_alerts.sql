WITH spending AS (
    SELECT account_id, transaction_date::DATE AS trade_day, message_id, transaction_date AS crossed_at,
           sum(total) OVER (PARTITION BY account_id, transaction_date::DATE ORDER BY transaction_date, message_id)
               AS spent,
           limit_budget
    FROM classified_transactions
    WHERE message_id IS NOT NULL AND reason IS NULL AND transaction_code = 'buy' AND total > 0
)
SELECT * FROM spending
WHERE spent > limit_budget
QUALIFY row_number() OVER (PARTITION BY account_id, trade_day ORDER BY crossed_at, message_id) = 1
