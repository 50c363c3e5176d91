WITH gaps AS (
    SELECT account_id, transaction_date,
           transaction_date > lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date)
                              + INTERVAL 30 MINUTES AS follows_pause
    FROM timely_messages
    WHERE account_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY account_id ORDER BY transaction_date) AS session_no
    FROM gaps
)
SELECT account_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end, count(*) AS trade_count
FROM numbered
GROUP BY account_id, session_no
