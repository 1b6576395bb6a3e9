-- The keys under each document's info. Leaves out match_info, whose JSON may be laid out freely.
WITH documents AS MATERIALIZED (
    SELECT * FROM landing_files WHERE try(json_type(content)) = 'OBJECT'
)
SELECT filename,
    CASE WHEN json_type(content, '$.info') = 'OBJECT' THEN
        coalesce(array_to_string(list_sort(json_keys(content, '$.info')), ','), '')
    END AS info_keys
FROM documents
