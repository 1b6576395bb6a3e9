-- The run and wicket leaders of each event in a warehouse built from the uploads.
WITH documents AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY arrived_at, content) AS version
    FROM landing_files
    WHERE try(json_type(content)) = 'OBJECT'
), known AS (
    SELECT json_value(unnest(content->'$.info.teams[*]'), '$')->>'$' FROM documents
), innings AS (
    SELECT json_value(content, '$.info.event.name')->>'$' AS event_name,
        unnest(content->'$.innings[*]') AS body
    FROM documents
    WHERE version = 1
        AND (json_value(content, '$.info.teams[0]')->>'$') IN (FROM known)
        AND (json_value(content, '$.info.teams[1]')->>'$') IN (FROM known)
        AND (json_value(content, '$.info.toss.winner')->>'$') IN (FROM known)
), balls AS (
    SELECT event_name, unnest(body->'$.overs[*].deliveries[*]') AS ball
    FROM innings
    WHERE event_name IS NOT NULL AND (json_value(body, '$.team')->>'$') IN (FROM known)
), totals AS (
    SELECT 'runs' AS report, event_name, json_value(ball, '$.batter')->>'$' AS player_name,
        coalesce(sum(try_cast(ball->>'$.runs.batter' AS INT)), 0)::BIGINT AS total
    FROM balls
    GROUP BY ALL
    UNION ALL
    SELECT 'wickets', event_name, json_value(ball, '$.bowler')->>'$', count(*)
    FROM balls
    WHERE lower(json_value(ball, '$.wickets[0].kind')->>'$') NOT IN (
        'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
    )
    GROUP BY ALL
)
SELECT *
FROM totals
QUALIFY total = max(total) OVER (PARTITION BY report, event_name)
