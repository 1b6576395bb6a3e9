-- The deliveries that loading the staged batch adds, per file and batting team.
WITH stored_teams AS (
    SELECT team_name FROM dw_teams WHERE team_name IS NOT NULL
), known AS (
    SELECT team_name FROM stored_teams UNION SELECT team_name FROM stg_teams
), unfilled AS (
    SELECT filename, false AS new_match
    FROM dw_match_info ANTI JOIN dw_match_innings USING (match_id)
    UNION ALL
    SELECT DISTINCT filename, true
    FROM stg_match_info ANTI JOIN dw_match_info USING (filename)
    WHERE team1 IN (FROM known) AND team2 IN (FROM known) AND toss_winner IN (FROM known)
), balls AS (
    SELECT DISTINCT * EXCLUDE (powerplays_start_over, powerplays_end_over)
    FROM stg_match_innings
    WHERE batting_team IN (FROM known)
)
SELECT filename, batting_team, new_match,
    batting_team NOT IN (FROM stored_teams) AS new_team,
    count(*) AS deliveries,
    coalesce(sum(runs_total), 0)::BIGINT AS runs
FROM balls JOIN unfilled USING (filename)
GROUP BY filename, batting_team, new_match
