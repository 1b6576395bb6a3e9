-- People who take part in a delivery but are in no squad list of that document.
WITH documents AS MATERIALIZED (
    SELECT *, row_number() OVER () AS document_no
    FROM landing_files
    WHERE try(json_type(content)) = 'OBJECT'
), listed AS (
    SELECT document_no, json_value(unnest(content->'$.info.players.*[*]'), '$')->>'$' AS player_name
    FROM documents
), balls AS (
    SELECT document_no, filename, unnest(content->'$.innings[*].overs[*].deliveries[*]') AS ball
    FROM documents
), involved AS (
    SELECT document_no, filename, unnest(list_distinct([
        json_value(ball, '$.batter')->>'$',
        json_value(ball, '$.non_striker')->>'$',
        json_value(ball, '$.bowler')->>'$'
    ])) AS player_name
    FROM balls
), unlisted AS (
    SELECT document_no, filename, player_name, count(*) AS deliveries
    FROM involved ANTI JOIN listed USING (document_no, player_name)
    GROUP BY ALL
)
SELECT filename, player_name, max(deliveries) AS deliveries
FROM unlisted
GROUP BY ALL
