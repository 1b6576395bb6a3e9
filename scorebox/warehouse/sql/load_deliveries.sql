-- The deliveries that a load adds: those staged for stored matches that have none.
WITH team_keys AS (
    SELECT team_name AS batting_team, min(team_id) AS batting_team_id FROM dw_teams GROUP BY ALL
), unfilled AS (
    SELECT filename, match_id FROM dw_match_info ANTI JOIN dw_match_innings USING (match_id)
)
SELECT DISTINCT match_id, inning_id, over_no, batting_team_id, ball_in_over, batter, bowler,
    non_striker, runs_batter, extra_type, runs_extras, runs_total, dismissal_kind, out_player,
    is_powerplay
FROM stg_match_innings JOIN unfilled USING (filename) JOIN team_keys USING (batting_team)
