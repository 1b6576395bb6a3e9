-- Each bowler's balls, maidens, runs, wickets and economy per innings.
WITH overs AS (
    SELECT match_id, inning_id, bowler AS player_name, over_no,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS legal,
        coalesce(
            sum(runs_total - if(extra_type IN ('byes', 'legbyes'), coalesce(runs_extras, 0), 0)), 0
        ) AS conceded,
        count(*) FILTER (lower(dismissal_kind) NOT IN (
            'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
        )) AS taken
    FROM dw_match_innings
    WHERE bowler IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, inning_id, player_name,
    sum(legal)::BIGINT AS legal_balls,
    count(over_no) FILTER (legal >= 6 AND conceded = 0) AS maidens,
    sum(conceded)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets,
    coalesce(6 * runs_conceded / nullif(legal_balls, 0), 0) AS economy
FROM overs
GROUP BY match_id, inning_id, player_name
