SELECT account_id, count(*) AS document_count FROM account_docs WHERE account_id <> 0 GROUP BY ALL HAVING count(*) > 1
