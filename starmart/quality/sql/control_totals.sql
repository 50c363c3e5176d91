SELECT account_id, count(*) AS document_count,
       coalesce(sum(transaction_count), 0)::BIGINT AS declared,
       coalesce(sum(len(transactions)), 0)::BIGINT AS delivered,
       coalesce(sum(facts), 0)::BIGINT AS loaded,
       count(*) FILTER (transaction_count IS DISTINCT FROM coalesce(len(transactions), 0)) AS miscounted_documents
FROM transaction_docs LEFT JOIN (SELECT src_ord, count(*) AS facts FROM trades GROUP BY ALL) USING (src_ord)
GROUP BY account_id
