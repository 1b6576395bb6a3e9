-- Every delivery of a stored match, with the match's attributes and both team names.
WITH balls AS (
    SELECT *,
        CASE batting_team_id WHEN team1_id THEN team2_id WHEN team2_id THEN team1_id END
            AS bowling_team_id
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
)
SELECT match_id, inning_id, over_no, ball_in_over,
    batting.team_name AS batting_team, bowling.team_name AS bowling_team,
    batter, bowler, runs_batter, extra_type, runs_extras, runs_total, dismissal_kind, out_player,
    is_powerplay, match_date, match_type AS format, gender, event_type AS format_type, event_name
FROM balls
LEFT JOIN dw_teams AS batting ON batting_team_id = batting.team_id
LEFT JOIN dw_teams AS bowling ON bowling_team_id = bowling.team_id
