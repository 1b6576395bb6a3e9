-- Each player's runs and wickets before and after the staged batch is loaded.
WITH known AS (
    SELECT team_name FROM dw_teams UNION SELECT team_name FROM stg_teams
), unfilled AS (
    SELECT filename FROM dw_match_info ANTI JOIN dw_match_innings USING (match_id)
    UNION ALL
    SELECT DISTINCT filename
    FROM stg_match_info ANTI JOIN dw_match_info USING (filename)
    WHERE team1 IN (FROM known) AND team2 IN (FROM known) AND toss_winner IN (FROM known)
), staged AS (
    SELECT DISTINCT * EXCLUDE (powerplays_start_over, powerplays_end_over)
    FROM stg_match_innings
    WHERE batting_team IN (FROM known)
), balls AS (
    SELECT batter, bowler, runs_batter, dismissal_kind, true AS was_stored
    FROM dw_match_innings SEMI JOIN dw_match_info USING (match_id)
    UNION ALL
    SELECT batter, bowler, runs_batter, dismissal_kind, false
    FROM staged JOIN unfilled USING (filename)
), credits AS (
    SELECT batter AS player_name, coalesce(runs_batter, 0) AS runs, false AS wicket, was_stored
    FROM balls
    UNION ALL
    SELECT bowler, 0, lower(dismissal_kind) NOT IN (
        'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
    ), was_stored
    FROM balls
)
SELECT player_name,
    sum(if(was_stored, runs, 0))::BIGINT AS runs_before,
    sum(runs)::BIGINT AS runs_after,
    count(*) FILTER (wicket AND was_stored) AS wickets_before,
    count(*) FILTER (wicket) AS wickets_after
FROM credits
WHERE player_name IS NOT NULL
GROUP BY player_name
