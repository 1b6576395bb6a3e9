-- The team table after a load. Leaves out team_id: the load chooses the new keys.
SELECT team_name, team_id AS stored_id, team_type FROM dw_teams
UNION ALL
SELECT team_name, NULL, min(team_type)
FROM stg_teams ANTI JOIN dw_teams USING (team_name)
WHERE team_name IS NOT NULL
GROUP BY team_name
