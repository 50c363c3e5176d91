-- Bucketed transactions (located by src_ord and txn_pos) and distinct feed messages (by message_id), parsed.
WITH written AS (
    SELECT * FROM flatten_transactions
    UNION ALL BY NAME
    SELECT DISTINCT * FROM trade_feed
)
SELECT w.src_ord, w.txn_pos, w.message_id, w.received_at, w.account_id, d.instant AS transaction_date,
       w.transaction_code, nullif(w.symbol, '') AS symbol, a.number AS amount, p.number AS price, t.number AS total,
       CASE WHEN a.number IS NULL THEN 'amount'
            WHEN p.number IS NULL AND w.price IS NOT NULL THEN 'price'
            WHEN t.number IS NULL AND w.total IS NOT NULL THEN 'total' END AS bad_field
FROM written w
LEFT JOIN parsed_dates d ON d.date_text = w.date_json
LEFT JOIN parsed_numbers a ON a.number_text = w.amount
LEFT JOIN parsed_numbers p ON p.number_text = w.price
LEFT JOIN parsed_numbers t ON t.number_text = w.total
