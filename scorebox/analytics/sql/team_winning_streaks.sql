-- Each team's longest and current run of wins per format and gender.
WITH sides AS (
    SELECT unnest([team1_id, team2_id]) AS team_id, upper(match_type) AS format, gender,
        match_date, match_id, match_winner_id
    FROM dw_match_info
    WHERE match_date IS NOT NULL AND team1_id <> team2_id
), results AS (
    SELECT *, match_winner_id IS NOT DISTINCT FROM team_id AS won,
        count(*) FILTER (NOT won) OVER (
            PARTITION BY team_id, format, gender ORDER BY match_date, match_id
        ) AS setbacks
    FROM sides
), streaks AS (
    SELECT team_id, format, gender, setbacks,
        count(*) AS matches,
        count(*) FILTER (won) AS wins,
        min(match_date) FILTER (won) AS first_win,
        max(match_date) FILTER (won) AS last_win
    FROM results
    GROUP BY ALL
)
SELECT team_id, format, gender,
    sum(matches)::BIGINT AS played,
    max(wins) AS longest_streak,
    first(first_win ORDER BY wins DESC, setbacks) AS streak_start,
    first(last_win ORDER BY wins DESC, setbacks) AS streak_end,
    arg_max(wins, setbacks) AS current_streak
FROM streaks
GROUP BY ALL
