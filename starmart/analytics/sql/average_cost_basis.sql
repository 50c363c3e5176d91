-- Folds each history trade by trade. A step and the running state share one struct type, as list_reduce demands.
WITH histories AS (
    SELECT account_id, symbol,
           list({'shares': signed_amount, 'cost': price, 'uncovered': 0::DOUBLE}
                ORDER BY transaction_date, src_ord, txn_pos) AS steps
    FROM share_trades
    WHERE amount > 0 AND price > 0
    GROUP BY ALL
),
folded AS (
    SELECT account_id, symbol,
           list_reduce(
               [{'shares': 0::DOUBLE, 'cost': 0::DOUBLE, 'uncovered': 0::DOUBLE}] || steps,
               lambda held, step: {
                   'shares': greatest(held.shares + step.shares, 0),
                   'cost': CASE WHEN step.shares < 0 THEN held.cost
                                ELSE (held.shares * held.cost + step.shares * step.cost)
                                     / (held.shares + step.shares) END,
                   'uncovered': held.uncovered + greatest(-step.shares - held.shares, 0)
               }
           ) AS ending
    FROM histories
)
SELECT account_id, symbol, ending.shares AS held_amount,
       CASE WHEN ending.shares > 0 THEN ending.cost END AS average_cost,
       ending.uncovered AS uncovered_amount
FROM folded
