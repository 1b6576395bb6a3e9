-- Each match of a warehouse built from the uploads. Leaves out match_id: the load chooses it.
WITH documents AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY arrived_at, content) AS version
    FROM landing_files
    WHERE try(json_type(content)) = 'OBJECT'
), known AS (
    SELECT json_value(unnest(content->'$.info.teams[*]'), '$')->>'$' FROM documents
), squads AS (
    SELECT unnest(json_keys(content, '$.info.players')) AS team,
        unnest(content->'$.info.players.*') AS squad
    FROM documents
), listed AS (
    SELECT json_value(unnest(squad->'$[*]'), '$')->>'$' FROM squads WHERE team IN (FROM known)
), matches AS (
    SELECT filename,
        json_value(content, '$.info.teams[0]')->>'$' AS team1,
        json_value(content, '$.info.teams[1]')->>'$' AS team2,
        json_value(content, '$.info.toss.winner')->>'$' AS toss_winner,
        json_value(content, '$.info.outcome.winner')->>'$' AS winner,
        json_value(content, '$.info.player_of_match[0]')->>'$' AS awarded
    FROM documents
    WHERE version = 1
), balls AS (
    SELECT filename, unnest(body->'$.overs[*].deliveries[*]') AS ball
    FROM (SELECT filename, unnest(content->'$.innings[*]') AS body FROM documents WHERE version = 1)
    WHERE (json_value(body, '$.team')->>'$') IN (FROM known)
)
SELECT filename, team1, team2, toss_winner,
    if(winner IN (FROM known), winner, NULL) AS match_winner,
    if(awarded IN (FROM listed), awarded, NULL) AS pom,
    count(ball) AS deliveries,
    coalesce(sum(try_cast(ball->>'$.runs.total' AS INT)), 0)::BIGINT AS runs,
    count(json_value(ball, '$.wickets[0].kind')->>'$') AS wickets
FROM matches LEFT JOIN balls USING (filename)
WHERE team1 IN (FROM known) AND team2 IN (FROM known) AND toss_winner IN (FROM known)
GROUP BY filename, team1, team2, toss_winner, winner, awarded
