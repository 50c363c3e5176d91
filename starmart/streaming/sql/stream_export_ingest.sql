SELECT export_id, sum(file_count)::BIGINT AS file_count, sum(unreadable_files)::BIGINT AS unreadable_files,
       max(document_count) FILTER (collection_name = 'customers') AS customer_documents,
       max(document_count) FILTER (collection_name = 'accounts') AS account_documents,
       max(document_count) FILTER (collection_name = 'transactions') AS transaction_documents,
       CASE WHEN sum(unreadable_files) > 0 THEN 'broken'
            WHEN bool_and(accepted) THEN 'ready'
            ELSE 'waiting' END AS status
FROM input_guard
GROUP BY export_id
HAVING max(input_guard.file_count) > 0
