-- Matches stored more than once, under any filename and with the teams in either order.
WITH totals AS (
    SELECT match_id, count(*) AS deliveries, sum(runs_total) AS runs
    FROM dw_match_innings
    GROUP BY match_id
)
SELECT match_id, filename, min(match_id) OVER same AS original_id, count(*) OVER same AS copies
FROM dw_match_info
JOIN dw_teams AS home ON team1_id = home.team_id
JOIN dw_teams AS away ON team2_id = away.team_id
LEFT JOIN totals USING (match_id)
WHERE match_date IS NOT NULL AND home.team_name IS NOT NULL AND away.team_name IS NOT NULL
WINDOW same AS (
    PARTITION BY match_date, match_type, gender, venue,
        list_sort([home.team_name, away.team_name]), deliveries, coalesce(runs, 0)
)
QUALIFY copies > 1
