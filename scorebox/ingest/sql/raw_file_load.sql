-- One receipt per upload: whether it loaded, its size, and the outline of its document.
WITH uploads AS MATERIALIZED (
    SELECT *, if(try(json_type(content)) = 'OBJECT', content, NULL) AS document FROM landing_files
)
SELECT filename, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    if(document IS NULL, 'rejected', 'loaded') AS status,
    strlen(content) AS n_bytes,
    length(json_keys(document))::INT AS top_keys,
    if(json_type(document, '$.innings') = 'ARRAY', json_array_length(document, '$.innings'), NULL)
        ::INT AS innings
FROM uploads
