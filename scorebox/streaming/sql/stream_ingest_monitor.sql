-- What the file feed brought in each UTC hour.
WITH arrivals AS MATERIALIZED (
    SELECT make_timestamp(epoch_us(arrived_at)) AS arrived_at, strlen(content) AS size,
        ends_with(filename, '.json') AS considered,
        if(considered AND try(json_type(content)) = 'OBJECT', content, NULL) AS document
    FROM landing_files
)
SELECT date_trunc('hour', arrived_at) AS hour_start,
    count(*) AS uploads,
    coalesce(sum(size), 0)::BIGINT AS n_bytes,
    count(*) FILTER (NOT considered) AS skipped,
    count(*) FILTER (considered AND document IS NULL) AS unreadable,
    count(document) AS documents,
    count(*) FILTER (
        try_cast(regexp_extract(document->>'$.info.dates[0]', '^\d{4}-\d{2}-\d{2}$') AS DATE)
            < arrived_at::DATE - 30
    ) AS late_matches
FROM arrivals
GROUP BY hour_start
