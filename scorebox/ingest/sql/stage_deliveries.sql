-- One row per delivery in the documents, by the batch rules.
WITH documents AS MATERIALIZED (
    SELECT * FROM landing_files WHERE try(json_type(content)) = 'OBJECT'
), innings AS (
    SELECT filename, json_value(content, '$.info.match_type')->>'$' AS match_type,
        generate_subscripts(content->'$.innings[*]', 1)::INT AS inning_id,
        unnest(content->'$.innings[*]') AS body
    FROM documents
), overs AS (
    SELECT * EXCLUDE (body), json_value(body, '$.team')->>'$' AS batting_team,
        unnest(body->'$.overs[*]') AS body
    FROM innings
), balls AS (
    SELECT * EXCLUDE (body), try_cast(body->>'$.over' AS INT) + 1 AS over_no,
        generate_subscripts(body->'$.deliveries[*]', 1)::INT AS ball_in_over,
        unnest(body->'$.deliveries[*]') AS ball
    FROM overs
)
SELECT filename, inning_id, over_no, batting_team, ball_in_over,
    json_value(ball, '$.batter')->>'$' AS batter,
    json_value(ball, '$.bowler')->>'$' AS bowler,
    json_value(ball, '$.non_striker')->>'$' AS non_striker,
    try_cast(ball->>'$.runs.batter' AS INT) AS runs_batter,
    list_filter(
        ['wides', 'noballs', 'byes', 'legbyes', 'penalty'],
        lambda kind: try_cast(ball->'$.extras'->>kind AS DOUBLE) IS NOT NULL
    )[1] AS extra_type,
    try_cast(ball->>'$.runs.extras' AS INT) AS runs_extras,
    try_cast(ball->>'$.runs.total' AS INT) AS runs_total,
    json_value(ball, '$.wickets[0].kind')->>'$' AS dismissal_kind,
    json_value(ball, '$.wickets[0].player_out')->>'$' AS out_player,
    coalesce(ceil(try_cast(ball->>'$.powerplay_start' AS DOUBLE)), start_over, 1)
        AS powerplays_start_over,
    coalesce(ceil(try_cast(ball->>'$.powerplay_end' AS DOUBLE)), end_over, 0)
        AS powerplays_end_over,
    if(over_no BETWEEN powerplays_start_over AND powerplays_end_over, 1, 0) AS is_powerplay
FROM balls LEFT JOIN default_powerplays USING (match_type)
