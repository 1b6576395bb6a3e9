-- The staged files that a load would drop, why, and the deliveries that go with them.
WITH known AS (
    SELECT team_name FROM dw_teams UNION SELECT team_name FROM stg_teams
), verdicts AS (
    SELECT filename,
        count(*) FILTER (team1 IN (FROM known) AND team2 IN (FROM known)) AS with_teams,
        count(toss_winner) AS with_toss,
        count(*) FILTER (
            team1 IN (FROM known) AND team2 IN (FROM known) AND toss_winner IN (FROM known)
        ) AS accepted
    FROM stg_match_info
    GROUP BY filename
), sizes AS (
    SELECT filename, count(*) AS deliveries FROM stg_match_innings GROUP BY filename
)
SELECT filename,
    CASE
        WHEN accepted IS NULL THEN 'no_match_row'
        WHEN with_teams = 0 THEN 'unknown_team'
        WHEN with_toss = 0 THEN 'no_toss'
        ELSE 'unknown_toss_winner'
    END AS reason,
    coalesce(deliveries, 0) AS lost_deliveries
FROM verdicts FULL JOIN sizes USING (filename)
WHERE coalesce(accepted, 0) = 0 AND filename NOT IN (SELECT filename FROM dw_match_info)
