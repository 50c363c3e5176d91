CREATE OR REPLACE TEMPORARY VIEW one_side AS SELECT * FROM fact_transactions WHERE transaction_code = 'buy';

SELECT id_transaction, date_id, transaction_code FROM one_side ORDER BY amount DESC, id_transaction;

-- A statement that fails is logged, and the script goes on.
SELECT * FROM a_table_that_does_not_exist;

CREATE OR REPLACE TEMPORARY VIEW one_side AS SELECT * FROM fact_transactions WHERE transaction_code = 'sell';

SELECT id_transaction, date_id, transaction_code FROM one_side ORDER BY amount DESC, id_transaction;
