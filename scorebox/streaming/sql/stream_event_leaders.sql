-- The top three run scorers of each event over the distinct staged deliveries, ties kept.
SELECT event_name, batter AS player_name,
    coalesce(sum(runs_batter), 0)::BIGINT AS total_runs,
    (rank() OVER (PARTITION BY event_name ORDER BY total_runs DESC))::INT AS run_rank
FROM (SELECT DISTINCT * FROM stg_match_innings)
JOIN (SELECT DISTINCT filename, event_name FROM stg_match_info) USING (filename)
WHERE batter IS NOT NULL AND event_name IS NOT NULL
GROUP BY event_name, batter
QUALIFY run_rank <= 3
