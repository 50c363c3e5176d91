WITH valued AS (
    SELECT symbol, transaction_code,
           CASE WHEN coalesce(amount, '') = '' OR a.number = 0 THEN q.number ELSE a.number END AS shares
    FROM flatten_transactions
    LEFT JOIN parsed_numbers a ON a.number_text = amount
    LEFT JOIN parsed_numbers q ON q.number_text = quantity
)
SELECT symbol,
       round(coalesce(avg(shares) FILTER (transaction_code = 'buy'), 0)::DECIMAL(38, 9), 2)::DOUBLE AS buy_mean,
       round(coalesce(avg(shares) FILTER (transaction_code = 'sell'), 0)::DECIMAL(38, 9), 2)::DOUBLE AS sell_mean
FROM valued
WHERE symbol <> '' AND transaction_code IN ('buy', 'sell') AND shares IS NOT NULL
GROUP BY symbol
