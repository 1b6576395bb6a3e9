-- The highest run scorers of each event, ties kept.
SELECT event_name, batter AS player_name, coalesce(sum(runs_batter), 0)::BIGINT AS total_runs
FROM dw_match_innings JOIN dw_match_info USING (match_id)
WHERE event_name IS NOT NULL
GROUP BY event_name, batter
QUALIFY total_runs = max(total_runs) OVER (PARTITION BY event_name)
ORDER BY event_name, player_name
