-- The raw table once the feed has caught up: the first readable version of each match file.
WITH documents AS MATERIALIZED (
    SELECT *
    FROM landing_files
    WHERE ends_with(filename, '.json') AND try(json_type(content)) = 'OBJECT'
    QUALIFY 1 = row_number() OVER (PARTITION BY filename ORDER BY arrived_at, content)
)
SELECT filename, make_timestamp(epoch_us(arrived_at)) AS arrived_at, strlen(content) AS n_bytes,
    json_value(content, '$.info.venue')->>'$' AS venue
FROM documents
