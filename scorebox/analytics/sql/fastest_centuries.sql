-- The ten centuries of each format that took the fewest balls, ties kept.
WITH progress AS (
    SELECT upper(match_type) AS format, match_id, inning_id, batter AS player_name,
        over_no, ball_in_over, runs_batter,
        sum(runs_batter) OVER so_far AS score,
        count(*) FILTER (extra_type IS DISTINCT FROM 'wides') OVER so_far AS faced
    FROM (SELECT DISTINCT * FROM dw_match_innings) JOIN dw_match_info USING (match_id)
    WHERE batter IS NOT NULL AND over_no IS NOT NULL AND match_type IS NOT NULL
    WINDOW so_far AS (PARTITION BY match_id, inning_id, batter ORDER BY over_no, ball_in_over)
)
SELECT format, match_id, inning_id, player_name,
    first(faced ORDER BY over_no, ball_in_over) FILTER (score >= 100) AS balls_to_century,
    sum(runs_batter)::BIGINT AS final_runs,
    (rank() OVER (PARTITION BY format ORDER BY balls_to_century))::INT AS speed_rank
FROM progress
GROUP BY format, match_id, inning_id, player_name
HAVING max(score) >= 100
QUALIFY speed_rank <= 10
