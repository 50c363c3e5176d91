-- One row if all three collections have rows, and none if a load of them is aborted.
SELECT true AS proceeds
WHERE EXISTS (FROM customer_docs) AND EXISTS (FROM account_docs) AND EXISTS (FROM transaction_docs)
