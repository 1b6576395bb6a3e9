-- The spread of first-innings totals per venue and format.
WITH totals AS (
    SELECT venue, upper(match_type) AS format, coalesce(sum(runs_total), 0)::BIGINT AS runs
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
    WHERE inning_id = 1 AND venue IS NOT NULL AND match_type IS NOT NULL
    GROUP BY match_id, venue, format
)
SELECT venue, format,
    count(*) AS innings,
    min(runs) AS lowest,
    max(runs) AS highest,
    avg(runs) AS mean,
    stddev_samp(runs) AS std_dev,
    quantile_cont(runs, 0.25) AS p25,
    quantile_cont(runs, 0.5) AS median,
    quantile_cont(runs, 0.75) AS p75
FROM totals
GROUP BY ALL
