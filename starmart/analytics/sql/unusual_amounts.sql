WITH usual AS (
    SELECT account_id, quantile_cont(amount, 0.25) AS lower_quartile, quantile_cont(amount, 0.75) AS upper_quartile
    FROM trades
    GROUP BY account_id
    HAVING count(*) >= 20
)
SELECT src_ord, txn_pos, account_id, amount, lower_quartile, upper_quartile
FROM trades JOIN usual USING (account_id)
WHERE amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
