SELECT *
FROM (
    SELECT if(transaction_code = 'buy', 2, 5) AS statement_no,
           row_number() OVER (PARTITION BY transaction_code ORDER BY amount DESC, id_transaction) AS line_no,
           'rows' AS outcome, concat_ws(' | ', id_transaction, date_id, transaction_code) AS line
    FROM fact_transactions
    WHERE transaction_code IN ('buy', 'sell')
    UNION ALL
    SELECT number, 0, CASE WHEN number = 3 THEN 'failed' WHEN answered THEN 'rows' ELSE 'no_rows' END,
           CASE WHEN answered THEN 'id_transaction | date_id | transaction_code' END
    FROM (
        SELECT number, code IN (SELECT transaction_code FROM trades) AS answered
        FROM (VALUES (1, NULL), (2, 'buy'), (3, NULL), (4, NULL), (5, 'sell')) AS script(number, code)
    )
)
WHERE EXISTS (FROM load_proceeds)
