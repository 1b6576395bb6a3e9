-- Deliveries and runs per kind of extra.
SELECT extra_type, count(*) AS delivery_count, sum(runs_extras)::BIGINT AS extra_runs
FROM dw_match_innings
WHERE extra_type IS NOT NULL
GROUP BY ALL
ORDER BY extra_runs DESC, extra_type
