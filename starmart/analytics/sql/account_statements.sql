WITH counted AS (
    SELECT *, date_trunc('quarter', transaction_date)::DATE AS traded_in
    FROM share_trades
    WHERE amount > 0 AND price > 0 AND transaction_date::DATE <= DATE '2025-05-16'
),
quarters AS (
    SELECT unnest(generate_series(min(traded_in), DATE '2025-04-01', INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM counted
),
so_far AS (SELECT *, traded_in = quarter_start AS is_new FROM counted JOIN quarters ON traded_in <= quarter_start),
closing AS (
    SELECT symbol, quarter_start, arg_max(price, (transaction_date, src_ord, txn_pos)) AS last_price
    FROM so_far
    GROUP BY ALL
),
held AS (
    SELECT account_id, symbol, quarter_start, count(*) FILTER (is_new) AS moves, sum(signed_amount) AS shares,
           sum(amount * price) FILTER (is_new AND transaction_code = 'buy') AS bought,
           sum(amount * price) FILTER (is_new AND transaction_code = 'sell') AS sold
    FROM so_far
    GROUP BY ALL
)
SELECT account_id, quarter_start, sum(moves)::BIGINT AS trade_count,
       coalesce(sum(bought), 0) AS bought_value, coalesce(sum(sold), 0) AS sold_value,
       sum(greatest(shares, 0) * last_price) AS long_value, sum(greatest(-shares, 0) * last_price) AS short_value
FROM held JOIN closing USING (symbol, quarter_start)
GROUP BY ALL
