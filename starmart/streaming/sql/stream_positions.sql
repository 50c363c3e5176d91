WITH live AS (
    SELECT account_id, symbol, count(*) AS feed_trades, max(transaction_date) AS last_trade,
           sum(if(transaction_code = 'buy', amount, -amount)) AS moved
    FROM classified_transactions
    WHERE message_id IS NOT NULL AND reason IS NULL AND symbol IS NOT NULL AND transaction_code IN ('buy', 'sell')
    GROUP BY ALL
),
opening AS (SELECT account_id, symbol, sum(signed_amount) AS held FROM trades GROUP BY ALL)
SELECT account_id, symbol, coalesce(held, 0) AS opening_position, feed_trades, last_trade,
       opening_position + moved AS current_position
FROM live LEFT JOIN opening USING (account_id, symbol)
