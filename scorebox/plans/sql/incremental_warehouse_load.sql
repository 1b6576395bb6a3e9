-- Each match once the uploads are in the warehouse. Leaves out match_id: the load chooses it.
WITH documents AS MATERIALIZED (
    SELECT filename, content
    FROM landing_files
    WHERE ends_with(filename, '.json') AND try(json_type(content)) = 'OBJECT'
    QUALIFY 1 = row_number() OVER (PARTITION BY filename ORDER BY arrived_at, content)
), files AS (
    SELECT filename, content,
        list_transform(
            json_extract(content, '$.info.teams[*]'), lambda team: json_value(team, '$')->>'$'
        ) AS own,
        list_concat(own, (SELECT list(team_name) FROM dw_teams)) AS known
    FROM documents
), matches AS (
    SELECT filename, match_id AS stored_id FROM dw_match_info
    UNION ALL
    SELECT filename, NULL
    FROM files ANTI JOIN dw_match_info USING (filename)
    WHERE own[1] IS NOT NULL AND own[2] IS NOT NULL
        AND list_contains(known, json_value(content, '$.info.toss.winner')->>'$')
), balls AS (
    SELECT filename, unnest(body->'$.overs[*].deliveries[*]') AS ball
    FROM (SELECT filename, known, unnest(content->'$.innings[*]') AS body FROM files)
    WHERE list_contains(known, json_value(body, '$.team')->>'$')
), arrived AS (
    SELECT filename, count(*) AS deliveries, sum(try_cast(ball->>'$.runs.total' AS INT)) AS runs
    FROM balls
    GROUP BY filename
), stored AS (
    SELECT match_id AS stored_id, count(*) AS deliveries, coalesce(sum(runs_total), 0) AS runs
    FROM dw_match_innings
    GROUP BY match_id
)
SELECT filename, stored_id,
    coalesce(stored.deliveries, arrived.deliveries, 0) AS deliveries,
    coalesce(stored.runs, arrived.runs, 0)::BIGINT AS runs
FROM matches LEFT JOIN stored USING (stored_id) LEFT JOIN arrived USING (filename)
