WITH lots AS (
    SELECT *, sum(amount) OVER (PARTITION BY account_id, symbol, transaction_code
                                ORDER BY transaction_date, src_ord, txn_pos) AS last_share
    FROM share_trades
    WHERE amount > 0 AND price > 0
),
matches AS (
    SELECT s.*, b.price AS buy_price,
           CASE WHEN b.price IS NOT NULL
                THEN least(s.last_share, b.last_share) - greatest(s.last_share - s.amount, b.last_share - b.amount)
           END AS shares
    FROM (FROM lots WHERE transaction_code = 'sell') s
    LEFT JOIN (FROM lots WHERE transaction_code = 'buy') b
        ON b.account_id = s.account_id AND b.symbol = s.symbol
       AND b.last_share > s.last_share - s.amount AND b.last_share - b.amount < s.last_share
)
SELECT src_ord, txn_pos, account_id, symbol, amount AS sold_amount, coalesce(sum(shares), 0) AS matched_amount,
       coalesce(sum(shares * price), 0) AS proceeds, coalesce(sum(shares * buy_price), 0) AS cost
FROM matches
GROUP BY ALL
