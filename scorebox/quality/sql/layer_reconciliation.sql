-- Matches per layer and the gaps between the layers.
WITH documents AS (
    SELECT filename FROM landing_files WHERE try(json_type(content)) = 'OBJECT'
)
SELECT 'RAW MATCHES' AS metric, count(*) AS value FROM documents
UNION ALL SELECT 'STAGING MATCHES', count(*) FROM stg_match_info
UNION ALL SELECT 'DW MATCHES', count(*) FROM dw_match_info
UNION ALL SELECT 'DW DELIVERIES', count(*) FROM dw_match_innings
UNION ALL SELECT 'RAW NOT IN DW', count(DISTINCT filename)
    FROM documents ANTI JOIN dw_match_info USING (filename)
UNION ALL SELECT 'STAGING NOT IN DW', count(DISTINCT filename)
    FROM stg_match_info ANTI JOIN dw_match_info USING (filename)
UNION ALL SELECT 'DW WITHOUT DELIVERIES', count(*)
    FROM dw_match_info ANTI JOIN dw_match_innings USING (match_id)
