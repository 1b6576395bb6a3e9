-- The match files that have arrived but have no stored match.
SELECT filename,
    count(*) AS uploads,
    count(*) FILTER (try(json_type(content)) = 'OBJECT') AS readable_uploads,
    make_timestamp(epoch_us(min(arrived_at))) AS first_arrived_at,
    make_timestamp(epoch_us(max(arrived_at))) AS last_arrived_at
FROM landing_files ANTI JOIN dw_match_info USING (filename)
WHERE ends_with(filename, '.json')
GROUP BY filename
