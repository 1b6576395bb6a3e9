-- Every path and JSON type in the documents, with its number of values and of documents.
WITH RECURSIVE documents AS MATERIALIZED (
    SELECT content, row_number() OVER () AS document_no
    FROM landing_files
    WHERE try(json_type(content)) = 'OBJECT'
), found AS (
    SELECT document_no, unnest(json_keys(content)) AS path, unnest(content->'$.*') AS body
    FROM documents
    UNION ALL
    SELECT document_no,
        path || coalesce('.' || unnest(
            list_transform(json_keys(body), lambda name: if(path = 'info.players', '*', name))
        ), '[]'),
        unnest((body->'$.*') || (body->'$[*]'))
    FROM found
)
SELECT path,
    CASE json_type(body)
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT document_no) AS documents
FROM found
GROUP BY ALL
