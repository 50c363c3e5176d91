SELECT d.account_id, d.customer_natural_key, max(transaction_date)::DATE AS last_trade_day,
       (DATE '2025-05-16' - last_trade_day)::INTEGER AS idle_days
FROM account_directory d
LEFT JOIN trades t ON t.account_id = d.account_id AND transaction_date::DATE <= DATE '2025-05-16'
WHERE d.account_key IS NOT NULL
GROUP BY d.account_id, d.customer_natural_key
HAVING idle_days IS NULL OR idle_days > 365
