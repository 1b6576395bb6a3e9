-- The first thirty teams by key.
SELECT team_id, team_name, team_type
FROM dw_teams
ORDER BY team_id
LIMIT 30
