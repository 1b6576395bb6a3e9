-- One row per player and element of their list of teams.
SELECT player_id, player_name, team_id, team_name
FROM (SELECT player_id, player_name, unnest(teams) AS team_id FROM dw_players)
LEFT JOIN dw_teams USING (team_id)
