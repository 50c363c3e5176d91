WITH counted AS (SELECT * FROM share_trades WHERE transaction_date::DATE <= DATE '2025-05-16'),
prices AS (
    SELECT symbol, price AS last_price, transaction_date AS priced_at
    FROM counted
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY transaction_date DESC, src_ord DESC, txn_pos DESC) = 1
)
SELECT customer_natural_key, symbol, sum(signed_amount) AS net_amount, last_price, priced_at,
       net_amount * last_price AS market_value
FROM counted LEFT JOIN prices USING (symbol)
GROUP BY customer_natural_key, symbol, last_price, priced_at
