WITH expected AS (
    SELECT DISTINCT export_id, unnest(['customers', 'accounts', 'transactions']) AS collection_name FROM json_scan
),
counted AS (
    SELECT export_id, collection_name, count(file_id) AS file_count,
           count(*) FILTER (NOT readable) AS unreadable_files,
           coalesce(sum(document_count), 0)::BIGINT AS document_count
    FROM expected LEFT JOIN json_scan USING (export_id, collection_name)
    GROUP BY ALL
)
SELECT *, document_count > 0 AS has_rows,
       bool_and(document_count > 0 AND unreadable_files = 0) OVER (PARTITION BY export_id) AS accepted
FROM counted
