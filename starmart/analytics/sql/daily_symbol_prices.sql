WITH days AS (
    SELECT symbol, transaction_date::DATE AS trade_day,
           first(price ORDER BY transaction_date, src_ord, txn_pos) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY transaction_date, src_ord, txn_pos) AS close_price,
           count(*) AS trade_count, sum(amount) AS volume, sum(amount * price) AS turnover
    FROM share_trades
    WHERE amount > 0 AND price > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (turnover), turnover / volume AS weighted_price,
       sum(turnover) OVER recent / sum(volume) OVER recent AS weighted_price_30d
FROM days
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_day RANGE INTERVAL 29 DAYS PRECEDING)
