SELECT account_id AS id_account, max(amount) - min(amount) AS amount_range
FROM trades
GROUP BY account_id
ORDER BY amount_range DESC, account_id
LIMIT 1
