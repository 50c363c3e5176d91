SELECT username, count(*) AS document_count FROM customer_docs WHERE username <> '' GROUP BY ALL HAVING count(*) > 1
