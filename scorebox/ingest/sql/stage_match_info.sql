-- One row of match attributes per document, by the batch rules.
WITH documents AS MATERIALIZED (
    SELECT * FROM landing_files WHERE try(json_type(content)) = 'OBJECT'
)
SELECT filename,
    json_value(info, '$.match_type')->>'$' AS match_type,
    json_value(info, '$.gender')->>'$' AS gender,
    json_value(info, '$.season')->>'$' AS season,
    json_value(info, '$.city')->>'$' AS city,
    json_value(info, '$.venue')->>'$' AS venue,
    try_cast(regexp_extract(info->>'$.dates[0]', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS match_date,
    json_value(info, '$.teams[0]')->>'$' AS team1,
    json_value(info, '$.teams[1]')->>'$' AS team2,
    json_value(info, '$.toss.winner')->>'$' AS toss_winner,
    json_value(info, '$.toss.decision')->>'$' AS toss_decision,
    json_value(info, '$.outcome.winner')->>'$' AS match_winner,
    coalesce(
        try_cast(info->>'$.outcome.by.runs' AS BIGINT) || ' runs',
        try_cast(info->>'$.outcome.by.wickets' AS BIGINT) || ' wickets',
        'No Result'
    ) AS margin,
    json_value(info, '$.event.name')->>'$' AS event_name,
    json_value(info, '$.team_type')->>'$' AS event_type,
    json_value(info, '$.player_of_match[0]')->>'$' AS pom
FROM (SELECT filename, content->'$.info' AS info FROM documents)
