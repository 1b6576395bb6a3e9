-- The distinct pairs of team name and team type in the documents.
WITH documents AS MATERIALIZED (
    SELECT * FROM landing_files WHERE try(json_type(content)) = 'OBJECT'
), listed AS (
    SELECT unnest(content->'$.info.teams[*]') AS team,
        json_value(content, '$.info.team_type')->>'$' AS team_type
    FROM documents
)
SELECT DISTINCT json_value(team, '$')->>'$' AS team_name, team_type
FROM listed
WHERE team_name IS NOT NULL
