-- The distinct pairs of player and team in the squad lists.
WITH documents AS MATERIALIZED (
    SELECT * FROM landing_files WHERE try(json_type(content)) = 'OBJECT'
), squads AS (
    SELECT unnest(json_keys(content, '$.info.players')) AS team_name,
        unnest(content->'$.info.players.*') AS squad
    FROM documents
)
SELECT DISTINCT json_value(player, '$')->>'$' AS player_name, team_name
FROM (SELECT team_name, unnest(squad->'$[*]') AS player FROM squads)
WHERE player_name IS NOT NULL
