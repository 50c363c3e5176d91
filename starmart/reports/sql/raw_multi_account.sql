SELECT count(*) AS document_count FROM customer_docs WHERE len(accounts) > 1
