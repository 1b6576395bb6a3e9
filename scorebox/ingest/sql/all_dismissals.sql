-- Every dismissal in the documents, with its fielders.
WITH documents AS MATERIALIZED (
    SELECT * FROM landing_files WHERE try(json_type(content)) = 'OBJECT'
), innings AS (
    SELECT filename, generate_subscripts(content->'$.innings[*]', 1)::INT AS inning_id,
        unnest(content->'$.innings[*]') AS body
    FROM documents
), overs AS (
    SELECT filename, inning_id, unnest(body->'$.overs[*]') AS body FROM innings
), balls AS (
    SELECT filename, inning_id, try_cast(body->>'$.over' AS INT) + 1 AS over_no,
        generate_subscripts(body->'$.deliveries[*]', 1)::INT AS ball_in_over,
        unnest(body->'$.deliveries[*]') AS ball
    FROM overs
), wickets AS (
    SELECT * EXCLUDE (ball), generate_subscripts(ball->'$.wickets[*]', 1)::INT AS wicket_no,
        json_value(ball, '$.bowler')->>'$' AS bowler,
        unnest(ball->'$.wickets[*]') AS wicket
    FROM balls
)
SELECT * EXCLUDE (wicket),
    json_value(wicket, '$.kind')->>'$' AS dismissal_kind,
    json_value(wicket, '$.player_out')->>'$' AS out_player,
    list_aggregate(
        list_transform(
            json_extract(wicket, '$.fielders[*]'), lambda one: json_value(one, '$.name')->>'$'
        ),
        'string_agg',
        '; '
    ) AS fielders
FROM wickets
