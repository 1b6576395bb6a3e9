-- Every player's batting and bowling totals over the distinct staged deliveries.
WITH roles AS (
    SELECT *, unnest([batter, bowler]) AS player_name, unnest([true, false]) AS bats
    FROM (SELECT DISTINCT * FROM stg_match_innings)
)
SELECT player_name,
    coalesce(sum(runs_batter) FILTER (bats), 0)::BIGINT AS runs,
    count(*) FILTER (bats AND extra_type IS DISTINCT FROM 'wides') AS balls_faced,
    count(*) FILTER (bats AND runs_batter = 6) AS sixes,
    count(*) FILTER (NOT bats AND coalesce(extra_type, '') NOT IN ('wides', 'noballs'))
        AS legal_balls,
    count(*) FILTER (NOT bats AND lower(dismissal_kind) NOT IN (
        'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
    )) AS wickets
FROM roles
WHERE player_name IS NOT NULL
GROUP BY player_name
