-- The team keys that a repair retires, and the rows that referred to each.
SELECT team_id, team_name,
    min(team_id) OVER (PARTITION BY team_name) AS kept_id,
    (
        SELECT count(*) FROM dw_match_info
        WHERE team_id IN (team1_id, team2_id, toss_winner_id, match_winner_id)
    ) AS matches,
    (SELECT count(*) FROM dw_match_innings WHERE batting_team_id = team_id) AS deliveries,
    (SELECT count(*) FROM dw_players WHERE list_contains(teams, team_id)) AS players
FROM dw_teams
WHERE team_name IS NOT NULL
QUALIFY team_id > kept_id
