-- Per filename and fault, the uploads that could not be read, and whether another one could.
WITH uploads AS (
    SELECT filename,
        (try(json_type(content)) = 'OBJECT') IS TRUE AS readable,
        bool_or(readable) OVER (PARTITION BY filename) AS recovered,
        CASE left(ltrim(coalesce(content, ''), E' \t\r\n'), 1)
            WHEN '' THEN 'empty'
            WHEN '{' THEN 'broken_object'
            WHEN '<' THEN 'markup'
            ELSE 'other_text'
        END AS fault
    FROM landing_files
)
SELECT filename, fault, count(*) AS uploads, recovered
FROM uploads
WHERE NOT readable
GROUP BY ALL
