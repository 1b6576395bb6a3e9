-- Each player's catches, stumpings and run-outs in the first version of every file.
WITH documents AS MATERIALIZED (
    SELECT content
    FROM landing_files
    WHERE try(json_type(content)) = 'OBJECT'
    QUALIFY 1 = row_number() OVER (PARTITION BY filename ORDER BY arrived_at, content)
), wickets AS (
    SELECT json_value(ball, '$.bowler')->>'$' AS bowler, unnest(ball->'$.wickets[*]') AS wicket
    FROM (SELECT unnest(content->'$.innings[*].overs[*].deliveries[*]') AS ball FROM documents)
), credits AS (
    SELECT lower(json_value(wicket, '$.kind')->>'$') AS kind,
        unnest(list_distinct(if(kind = 'caught and bowled', [bowler], list_transform(
            json_extract(wicket, '$.fielders[*]'), lambda one: json_value(one, '$.name')->>'$'
        )))) AS player_name
    FROM wickets
)
SELECT player_name,
    count(*) FILTER (kind IN ('caught', 'caught and bowled')) AS catches,
    count(*) FILTER (kind = 'stumped') AS stumpings,
    count(*) FILTER (kind = 'run out') AS run_outs
FROM credits
GROUP BY player_name
