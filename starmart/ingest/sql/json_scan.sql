WITH parsed AS (SELECT *, try_cast(body AS JSON) AS content FROM export_files)
SELECT file_id, export_id, collection_name,
       CASE WHEN json_type(content) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(content, '$[*]'))
            THEN json_array_length(content)::INTEGER END AS document_count,
       document_count IS NOT NULL AS readable
FROM parsed
